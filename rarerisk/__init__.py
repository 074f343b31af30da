"""Rare-event (stroke) risk classification on Spark.

Plain ``DataFrame -> DataFrame`` functions for loading, validating and profiling
patient records, preparing features, resampling, training, evaluating and scoring,
plus batch and streaming jobs built from them.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers can run its
    UDFs without the package being installed or on their path."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
