"""End-to-end jobs and the queries built from them."""


def reset_caches() -> None:
    """Forget the training sets that jobs share, so that the next job rebuilds them."""
    from pyspark.sql import SparkSession

    from gatesift.plans.detector_data import forget_detector_data

    forget_detector_data(SparkSession.active())
