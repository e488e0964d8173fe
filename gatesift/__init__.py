"""gatesift: injection-attack analytics on Spark.

Turns raw payload collections into labelled corpora, builds word n-gram
features, trains and compares detectors, extracts candidate payloads from
recorded or streamed HTTP traffic, screens them with detectors and regex
rules, and reports verdicts, blocklists and traffic figures.  Every job is a
DataFrame -> DataFrame function over tables that the caller passes in.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
