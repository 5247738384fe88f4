"""Emission-sensor data pipelines and analytics on Apache Spark."""
