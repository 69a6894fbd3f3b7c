"""End-to-end tests from the raw layer to the dashboard, using three small source files with hand-computed results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from reelwise.cli import main
from reelwise.functions.numbers import rmse
from reelwise.jobs import ingest, tables
from reelwise.models.baselines import predict_global_mean
from reelwise.operators.cleaning import typed_ratings
from reelwise.operators.movie_reports import most_rated_titles
from reelwise.sources.delivery import Delivery
from tests.support import collect_sorted_rows

# Synthetic test data with a duplicate, a re-rating, an unknown movie, missing values and a corrupt line.
FILES = {
    "ratings.dat": """1::10::5::978307200
1::10::5::978307200
1::20::4::978307199
1::30::2::978393600
2::10::3::978307200
2::10::1::978393600
2::20::2::978307200
2::99::4::978307200
3::10::5::978307200
3::20::::978307200
4::30::4::
4::30::four::978307200
""",
    "movies.dat": """10::Café Nights, The (1999)::Comedy|Drama
20::Twin (1990)::Drama
30::Twin (1990)::Action|Drama
40::"Q" Days: Part 2 (1995)::Comedy
50::No Genre (2000)::
""",
    "users.dat": """1::F::25::4::02139
2::M::35::7::94110
2::M::35::7::94110
3::::18::1::10001
""",
}


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    for name, text in FILES.items():
        (folder / name).write_text(text, encoding="iso-8859-1")
    return Delivery(spark, str(folder))


def test_schema_inference_drops_leading_zeros_from_zip_codes(delivery):
    users = delivery.scan_inferred("users")
    assert [dtype for _, dtype in users.dtypes] == [
        "int",
        "string",
        "int",
        "int",
        "int",
        "string",
    ]
    assert users.filter("user_id = 1").first().zip_code == 2139


def test_typed_ingest_writes_row_counts_to_audit_table(delivery, database):
    ingest.ingest_typed_ratings(delivery, database)
    assert collect_sorted_rows(database.read(ingest.TYPED_RATINGS_AUDIT)) == [(12, 10)]


def test_cli_runs_pipeline_stages_individually(delivery, tmp_path, capsys):
    options = ["--location", str(tmp_path), "--database", "worked_example"]
    with pytest.raises(SystemExit):
        main(["lookup", "2", *options])
    assert "gold_recommendations" in capsys.readouterr().err

    for command in (
        ["ingest", delivery.folder],
        ["clean"],
        ["recommend", "--length", "2"],
        ["dashboard"],
    ):
        main([*command, *options])
    capsys.readouterr()
    main(["lookup", "2", "--top", "2", *options])
    assert "Twin (1990)" in capsys.readouterr().out
