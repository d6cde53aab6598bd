"""Documents with the odd cases every text operator has to survive."""

from __future__ import annotations

import pytest

ODD_SCHEMA = "doc_id bigint, text string, id string, hash string, hashes int, lang string, source string"


@pytest.fixture(scope="session")
def frame(spark):
    """Build documents from {doc_id: text}, with extra columns whose names operators may use themselves."""

    def build(texts: dict[int, str | None] | list[tuple[int | None, str | None]]):
        rows = list(texts.items()) if isinstance(texts, dict) else texts
        return spark.createDataFrame([(d, t, "x", None, 7, "en", None) for d, t in rows], ODD_SCHEMA).repartition(3)

    return build
