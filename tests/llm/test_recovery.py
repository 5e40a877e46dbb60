import pytest

from creditweir.llm import queries
from tests.losses import losing_machines
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query",
    [queries.huffman_token_files, queries.archived_pages, queries.common_line_removal],
)
def test_results_are_unchanged_after_task_and_shuffle_loss(spark, sample_dir, query):
    expected = collect_rows(query(spark, sample_dir))
    with losing_machines(spark):
        assert_same_rows(collect_rows(query(spark, sample_dir)), expected)
