"""Click-through-rate feature preparation, training, scoring and evaluation as Spark jobs."""

__version__ = "0.1.0"
