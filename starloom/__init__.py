"""Starloom: load marketplace CSV deliveries into a validated star schema with Apache Spark."""

__version__ = "0.2.0"
