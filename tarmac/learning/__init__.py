"""Delay and cancellation models trained with Spark MLlib."""
