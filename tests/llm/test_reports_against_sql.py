"""Compare corpus reports with their SQL equivalents on realistic texts and synthetic ones with repeats and typos."""

import pytest

from scoutline.llm.repeated_passages import repeated_passage_report
from scoutline.llm.repeated_passages_sql import REPEATED_PASSAGE_REPORT
from scoutline.llm.spelling_variants import spelling_variant_report
from scoutline.llm.spelling_variants_sql import SPELLING_VARIANT_REPORT
from tests.llm.corpora import make_documents, generate_text
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    repeated_passage_report: REPEATED_PASSAGE_REPORT,
    spelling_variant_report: SPELLING_VARIANT_REPORT,
}


@pytest.fixture(scope="module")
def edited_dir(spark, tmp_path_factory):
    min_length_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    texts = [
        None,
        "",
        " \t",
        "ha " * 36,
        "ho " * 35,
        f"a {short_passage} b",
        f"c {short_passage} d",
    ]
    texts += [f"Größe {min_length_passage} 😀", min_length_passage.replace(" ", "\r\n")]
    texts += [
        "Straßenbahn, " * 200,
        "straßenban " * 20,
        "strasenban strasenban Éclairs Éclairs",
    ]
    data_dir = tmp_path_factory.mktemp("edited")
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "edited_dir"])
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_report_matches_sql(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(STATEMENTS[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected)
