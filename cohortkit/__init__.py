"""Per-device features and demographic classifiers from phone, event and app tables, on Spark."""

from cohortkit.runtime.session import build_session
from cohortkit.sources.dataset import Dataset, load_dataset, open_dataset

__all__ = ["Dataset", "build_session", "load_dataset", "open_dataset"]
