"""Tests that results are unchanged when tasks fail partway through and are retried."""

import pytest

from gaugeline.llm.corpus import stage_table
from gaugeline.llm.packing import pack_by_retrieval
from gaugeline.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpora import make_documents, generate_text
from tests.test_task_retries import fail_first_task_attempt


@pytest.mark.parametrize("operator", [remove_repeated_substrings, pack_by_retrieval])
def test_results_are_independent_of_task_retries_and_row_order(spark, operator):
    docs = make_documents(
        spark,
        [
            f"{generate_text(seed % 7, 20)} {generate_text(seed, 20)}"
            for seed in range(60)
        ],
    )
    retried = stage_table(
        fail_first_task_attempt(
            operator(fail_first_task_attempt(docs.repartition(3, "text")))
        ),
        "retried",
    )
    assert sorted(retried.collect()) == sorted(operator(docs).collect())
