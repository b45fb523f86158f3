"""Job definitions that read inputs, apply operators and publish outputs."""
