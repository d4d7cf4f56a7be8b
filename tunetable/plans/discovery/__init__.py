"""Similarity and graph analysis of the catalog: related tracks, near-duplicate playlists and artist collaborations."""
