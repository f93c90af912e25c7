"""Streaming jobs that update word counts as texts arrive."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.text import lowercase_text
from tallyhouse.plans.word_counts import count_words, count_words_and_texts
from tallyhouse.sinks.upserts import UpsertTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.history import build_date_predicate
from tallyhouse.streaming.runner import StreamJob, is_batch_committed


class WordCountStream(StreamJob):
    """Maintains running word counts (word, n) over all text files in the landing directory."""

    def _start_queries(self) -> Iterator[StreamingQuery]:
        counts = count_words(self._reader().text(self.landing), "value")
        yield self._start_upserts(counts, "counts", self._counts)

    def result(self) -> DataFrame:
        return self._counts.read()

    @property
    def _counts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output}/counts", "word string, n bigint", ("word",)
        )


class DailyWordCountStream(StreamJob):
    """Maintains daily word counts (written_day, word, n, n_files) from ``text_files`` Parquet files.

    Words are lowercased. A file is counted under the day it was written, no matter how late it arrives.
    """

    def _start_queries(self) -> Iterator[StreamingQuery]:
        texts = self._reader().schema(SCHEMAS["text_files"]).parquet(self.landing)
        yield self._start_sink(
            texts.selectExpr("date(modified_at) AS written_day", "body"),
            "days",
            self._add,
        )

    def result(self) -> DataFrame:
        return self._days.read()

    @property
    def _days(self) -> UpsertTable:
        schema = "written_day date, word string, n bigint, n_files bigint"
        return UpsertTable(
            self.spark, f"{self.output}/days", schema, ("written_day", "word")
        )

    def _add(self, texts: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(batch_id, self._days):
            counts = count_words_and_texts(
                lowercase_text(texts, "body"),
                "body",
                ["written_day"],
                n_texts="n_files",
            )
            self._days.add(
                counts,
                batch_id,
                within=build_date_predicate(texts.select("written_day")),
            )
