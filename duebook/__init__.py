"""Rule-driven Spark back-office jobs for a bank, an employer and a clinic."""

__version__ = "0.1.0"
