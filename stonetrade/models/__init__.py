"""Models fitted on the export fact table. Predictive models are evaluated on a holdout of the most recent period."""
