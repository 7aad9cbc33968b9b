"""Election data processing on Apache Spark: registers, polling, the live count, the results board and audits."""

__version__ = "0.1.0"
