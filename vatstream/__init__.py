"""Spark-native processing of bioprocess telemetry.

Decodes fermenter readings and Raman spectra from topic records or recorded CSV
runs, derives model features (including Savitzky-Golay spectral derivatives),
scores them on the executors, stores the results idempotently and computes the
monitoring metrics, with the same DataFrame functions for batch and streaming.
"""

__version__ = "0.1.0"
