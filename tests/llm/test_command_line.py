"""Tests for running operators from the command line."""

import pytest

from tallyhouse.errors import JobError
from tallyhouse.llm.__main__ import execute, parse_arguments
from tallyhouse.llm.queries import PSEUDONYM_SECRET
from tallyhouse.settings import session_settings
from tests.awkward_data import write_table
from tests.comparing import collect_sorted_rows


def test_pseudonyms_job_requires_secret_and_new_output_directory(spark, tmp_path):
    # The date of birth and the secret are fake test values.
    write_table(tmp_path, "documents", [{"doc_id": 1, "text": "born 1990-05-17"}])
    options = parse_arguments(["pseudonyms", str(tmp_path), str(tmp_path / "output")])
    with pytest.raises(JobError, match=PSEUDONYM_SECRET):
        execute(spark, options)
    with session_settings(spark, {PSEUDONYM_SECRET: "made up"}):
        execute(spark, options)
        with pytest.raises(JobError, match="exists"):
            execute(spark, options)
    ((doc_id, text, n_replaced, pii_types),) = collect_sorted_rows(
        spark.read.parquet(options.output)
    )
    assert (doc_id, n_replaced, pii_types) == (1, 1, ("date",))
    assert text.startswith("born ") and "1990-05-17" not in text


@pytest.mark.parametrize(
    ("arguments", "status"),
    [(["--help"], 0), (["toxicity", "data"], 2), (["unknown"], 2)],
)
def test_exits_on_help_or_invalid_arguments(arguments, status):
    with pytest.raises(SystemExit) as exc_info:
        parse_arguments(arguments)
    assert exc_info.value.code == status
