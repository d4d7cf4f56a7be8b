"""Models trained on the catalog and the event log. Predictive models are evaluated on held-out data."""
