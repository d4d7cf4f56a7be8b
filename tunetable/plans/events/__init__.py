"""The playlist add/remove event log, its daily rollup, and analytics on both."""
