"""Formhouse: build an analytics warehouse from event feedback forms with Apache Spark."""

__version__ = "0.1.0"
