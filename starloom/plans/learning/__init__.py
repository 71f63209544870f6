"""Predictive models trained on the order history."""
