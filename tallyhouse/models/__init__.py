"""Predictive models that help analysts investigate reconciliation breaks."""
