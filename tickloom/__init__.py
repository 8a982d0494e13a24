"""PySpark jobs that load, validate, analyse and forecast daily stock prices and web sessions."""

__version__ = "0.1.0"
