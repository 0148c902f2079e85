"""Read, count and write TFRecord shards of ``Example`` records."""

from clickloom.sources.tfrecord.example import Feature
from clickloom.sources.tfrecord.writer import features_of, write_examples

__all__ = [
    "Feature",
    "features_of",
    "write_examples",
]
