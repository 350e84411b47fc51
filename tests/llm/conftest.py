"""Fixtures for the sample corpus and for forcing the shuffle joins used on large inputs."""

import pytest

from hangarcast.llm import frames
from hangarcast.llm.corpus import Corpus
from hangarcast.runtime import session_settings


@pytest.fixture(scope="session")
def corpus(spark, larger_fleet) -> Corpus:
    """Return a sample corpus of 1,000 labelled documents, plus some pages and embeddings."""
    return Corpus(spark, larger_fleet)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join shuffles, as it would on large inputs."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
