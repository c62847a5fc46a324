"""Tests for CSV ingestion, output files and the CLI."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from rowcast import cli
from rowcast.operators.split import split_without_key
from rowcast.plans.exports.loading import load_feed
from rowcast.plans.gym.repetitions import gym_repetition_regression
from rowcast.plans.houses.examples import house_holdout_split
from rowcast.plans.houses.pricing import fit_prices, house_price_regression
from rowcast.plans.houses.screening import house_feature_screening
from rowcast.plans.inputs.audits import CHECKS_BY_TABLE, model_input_validation
from rowcast.plans.subscribers.inactivity import subscriber_inactivity_classifier
from rowcast.plans.subscribers.usage import subscriber_usage_forecast
from rowcast.plans.trials.conversion import trial_conversion_models
from rowcast.plans.trials.examples import trial_keyless_split, trial_labelled_examples
from rowcast.reports import create_local_df
from rowcast.session import checkpoint, scratch_space, settings, get_shared_folder
from rowcast.sources.csv_files import load_csv, read_csv, read_input
from rowcast.sources.tables import COLUMN_TYPES, read_table, table_schema
from tests.compare import assert_same_rows, connect

# Synthetic competitors with alternative column names, no ID column and one unparseable age.
CONTEST_CSV = """Gender,Age,Height,Weight,NoOfReps
M,23,180,88,55
F,31,165,60,37
M,45,175,90,41
F,22,170,62,44
M,n/a,190,99,50
M,36,169,71,45
F,52,160,58,28
"""

# Synthetic sales, plus one record with an intentionally malformed ID and zipcode.
SALES_CSV = """\
sale_id,price,bedrooms,bathrooms,sqft_living,sqft_above,floors,waterfront,condition,grade,zipcode
9007199254740993,410000,3,2.5,1800,1500,2,0,3,7,98001
2,650000,4,3,2600,2600,2,0,4,9,98002.0
3,380000,2,1,1100,1100,1,0,3,7,98001
"""
MALFORMED_SALE = "n/a,500000,3,2,1900,1900,1,0,3,8,2.5\n"


def test_read_csv_infers_schema(spark, tmp_path):
    path = tmp_path / "one.csv"
    path.write_text(
        'a,b,c,d,e,f,g\n1,false,2016-01-01,20141013T000000,1.2e+006,,"x, ""y"""\n'
    )
    expected = (1, False, date(2016, 1, 1), "20141013T000000", 1.2e6, None, 'x, "y"')
    assert read_csv(spark, path).collect() == [expected]


def test_declared_schema_is_used_when_inference_is_disabled(spark, tmp_path):
    (tmp_path / "contest.csv").write_text(CONTEST_CSV)
    df = read_input(spark, tmp_path / "contest.csv", "gym_competitors", infer=False)
    assert dict(df.dtypes) == COLUMN_TYPES["gym_competitors"]
    assert df.filter("age IS NULL").collect() == [(4, "M", None, 190.0, 99.0, 50)]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        ("gym", "b.csv"): ["id,note", "", '1,"é, 😀"', ""],
        ("houses", "a.csv"): [
            f"{number},{'x' * (number % 700)}" for number in range(900)
        ],
        ("houses", "c d.csv"): ["only a header"],
    }
    for (feed, name), lines in files.items():
        (tmp_path / feed).mkdir(exist_ok=True)
        (tmp_path / feed / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    feed_args = f"--feed houses {tmp_path}/houses/*.csv --feed gym {tmp_path}/gym"
    small_splits = {"maxPartitionBytes": "20000", "openCostInBytes": "1"}
    with settings(
        spark, {f"spark.sql.files.{key}": size for key, size in small_splits.items()}
    ):
        cli.main(f"lines {feed_args} --data {tmp_path}/tables".split())

    expected = [
        (file_id, line_no, feed, line)
        for file_id, ((feed, _), lines) in enumerate(files.items(), start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/tables", "export_lines").collect(), expected
    )


def test_flag_columns_accept_numeric_and_boolean_literals(spark, tmp_path):
    (tmp_path / "views.csv").write_text("is_cancelled,firstSub\n0,true\n1,false\n")
    views = read_input(spark, tmp_path / "views.csv", "chapter_views").drop(
        "observation_id"
    )
    assert views.dtypes == [("is_cancelled", "boolean"), ("first_sub", "int")]
    assert_same_rows(views.collect(), [(False, 1), (True, 0)])


@pytest.mark.parametrize("infer", [False, True])
def test_malformed_values_are_counted_and_do_not_affect_other_rows(
    spark, tmp_path, caplog, infer
):
    (tmp_path / "clean.csv").write_text(SALES_CSV)
    (tmp_path / "stray.csv").write_text(SALES_CSV + MALFORMED_SALE)
    clean_df = read_input(spark, tmp_path / "clean.csv", "house_sales", infer=infer)
    assert not caplog.text
    malformed_df = read_input(spark, tmp_path / "stray.csv", "house_sales", infer=infer)
    assert [
        line.split()[0] for line in caplog.text.splitlines() if line.endswith(" 1")
    ] == [
        "sale_id",
        "zipcode",
    ]
    assert malformed_df.dtypes == clean_df.dtypes
    assert malformed_df.collect()[:3] == clean_df.collect()
    assert [row[::10] for row in malformed_df.collect()[:2]] == [
        (9007199254740993, 98001),
        (2, 98002),
    ]

    job = fit_prices(malformed_df)
    assert dict(job.reports["left_out"].rows)["no_id"] == 1
    assert job.table.collect() == fit_prices(clean_df).table.collect()


def test_integer_measure_with_fractional_value_is_widened_to_double(spark, tmp_path):
    (tmp_path / "contest.csv").write_text(CONTEST_CSV.replace("M,23,", "M,23.5,"))
    df, cast_failures = load_csv(spark, tmp_path / "contest.csv", "gym_competitors")
    assert [row.age for row in df.collect()] == [23.5, 31, 45, 22, None, 36, 52]
    assert [row for row in cast_failures.rows if row[1]] == [("age", 1)]


@pytest.mark.parametrize("n_files", [1, 3])
def test_csv_round_trip_preserves_quoted_newlines(spark, tmp_path, n_files):
    rows = [
        (1, "two\nlines", 1.5),
        (2, ' "a", b ', None),
        (3, None, 2.0),
        (3, None, 2.0),
    ]
    df = create_local_df(spark, rows, "id int, note string, x double").repartition(
        n_files
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(f"{tmp_path}/parts", header=True, escape='"', **no_trim_options)
    reloaded_df = read_csv(spark, list(tmp_path.glob("parts/*.csv")), multi_line=True)
    assert reloaded_df.dtypes == df.dtypes
    assert_same_rows(reloaded_df.collect(), rows)


def test_read_csv_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("p,q\n1,2\n")
    (tmp_path / "b.csv").write_text("q,p\n2,1\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_csv(spark, [tmp_path / "a.csv", tmp_path / "b.csv"]).collect()


@pytest.mark.parametrize(
    ("job", "table", "n_files"),
    [
        (house_feature_screening, "house_sales", 1),
        (gym_repetition_regression, "gym_competitors", 1),
        (house_price_regression, "house_sales", 1),
        (subscriber_usage_forecast, "chapter_views", 4),
        (subscriber_inactivity_classifier, "chapter_views", 4),
        (trial_conversion_models, "free_trials", 1),
    ],
)
def test_job_results_match_for_csv_and_parquet(
    spark, small_dir, tmp_path, job, table, n_files
):
    paths = [f"{tmp_path}/part-{index}.csv" for index in range(n_files)]
    with connect(small_dir) as connection:
        for index, path in enumerate(paths):
            # DuckDB writes "nan", but Spark expects "NaN".
            projection = "regexp_replace(COLUMNS(*)::VARCHAR, '^nan$', 'NaN')"
            partition_sql = f"SELECT {projection} FROM {table} t WHERE hash(t) % {n_files} = {index}"
            connection.execute(f"COPY ({partition_sql}) TO '{path}'")
    csv_result = job(spark, paths if n_files > 1 else paths[0])
    assert_same_rows(csv_result.collect(), job(spark, small_dir).collect(), 1e-6)


def test_cli_job_writes_result_and_reports(spark, tmp_path, caplog):
    (tmp_path / "contest.csv").write_text(CONTEST_CSV)
    command = (
        f"job repetitions --csv {tmp_path}/contest.csv --output {tmp_path}/out".split()
    )
    cli.main(command)
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == 6
    assert spark.read.parquet(f"{tmp_path}/out/coefficients").count() == 5
    exclusion_counts = spark.read.parquet(f"{tmp_path}/out/left_out").collect()
    assert dict(exclusion_counts) == {"no_label": 0, "no_feature": 1}
    schema = spark.read.parquet(f"{tmp_path}/out/schema").collect()
    assert schema == list(COLUMN_TYPES["gym_competitors"].items())
    assert dict(spark.read.parquet(f"{tmp_path}/out/misfits").collect())["age"] == 1
    logged_reports = [
        record.args[0] for record in caplog.records if record.name == "rowcast"
    ]
    assert logged_reports == [
        "misfits",
        "schema",
        "left_out",
        "coefficients",
        "metrics",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


@pytest.mark.parametrize(
    ("name", "label", "figures"),
    [
        ("repetitions", "no_of_reps", {"model": "prediction"}),
        ("prices", "price", {"model": "prediction"}),
        ("usage", "next_month_views", {"model": "prediction"}),
        ("inactivity", "next_month_views", {"model": "probability"}),
        (
            "conversion",
            "payments_made",
            {m: f"{m}_probability" for m in ("tree", "forest")},
        ),
    ],
)
def test_saved_model_reproduces_job_scores_on_unlabelled_rows(
    spark, small_dir, tmp_path, name, label, figures
):
    cli.main(f"job {name} --data {small_dir} --output {tmp_path}/job".split())
    unlabelled_df = read_table(spark, small_dir, cli.JOBS[name].table).drop(label)
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    unlabelled_df.write.csv(f"{tmp_path}/new", header=True, **no_trim_options)
    input_args = f"--model {tmp_path}/job/model --csv {tmp_path}/new"
    cli.main(f"score {name} {input_args} --output {tmp_path}/scores".split())

    job_df, scored_df = (
        spark.read.parquet(f"{tmp_path}/{run}/result") for run in ("job", "scores")
    )
    key = job_df.columns[0]
    score_column = "probability" if "probability" in scored_df.columns else "prediction"
    for model_name, column in figures.items():
        # Rows missing only the label are also scored, but the training job had to exclude them.
        matched_df = scored_df.filter(f"model_name = '{model_name}'").join(
            job_df, key, "semi"
        )
        assert_same_rows(
            matched_df.select(key, score_column).collect(),
            job_df.select(key, column).collect(),
        )


def test_screening_includes_extra_csv_columns(spark, tmp_path):
    # Synthetic sales data.
    (tmp_path / "sales.csv").write_text(
        "id,price,sqft_basement,grade\n1,10,1,7\n2,30,2,9\n"
    )
    screened_df = house_feature_screening(spark, tmp_path / "sales.csv").filter(
        "report = 'price'"
    )
    expected = [("price", 1.0), ("sqft_basement", 1.0)]
    assert_same_rows(screened_df.select("column_name", "figure").collect(), expected)


def test_cli_lists_and_runs_queries_and_streams(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    cli.main(["query", "trial_country_code_lookup", "--data", odd_dir])
    stdout = capsys.readouterr().out
    assert "house_ridge_coefficients: " in stdout
    assert "EUROPE" in stdout

    landing_arg = f"--landing {odd_dir}/house_sales.parquet"
    cli.main(
        f"stream house-screening {landing_arg} --data {odd_dir} --output {tmp_path}".split()
    )
    assert spark.read.parquet(f"{tmp_path}/current/*").count() == 11


def test_split_writes_train_and_holdout_with_all_columns(spark, odd_dir, tmp_path):
    house_holdout_split(spark, odd_dir, f"{tmp_path}/split")
    train_df, holdout_df = (
        spark.read.parquet(f"{tmp_path}/split/split_name={split_name}")
        for split_name in ("train", "holdout")
    )
    sales = read_table(spark, odd_dir, "house_sales")
    assert_same_rows(
        train_df.union(holdout_df).drop("bucket").collect(), sales.collect()
    )
    assert train_df.join(holdout_df, "sale_id").isEmpty()


def test_keyless_split_is_deterministic_and_writes_each_example_once(
    spark, odd_dir, tmp_path
):
    split_rows = trial_keyless_split(spark, odd_dir, f"{tmp_path}/split").collect()
    assert_same_rows(trial_keyless_split(spark, odd_dir).collect(), split_rows)
    examples = trial_labelled_examples(spark, odd_dir).drop("trial_id").collect()
    assert_same_rows([row[:-1] for row in split_rows], examples)
    for split_name in ("train", "holdout"):
        written_rows = spark.read.parquet(
            f"{tmp_path}/split/split_name={split_name}"
        ).collect()
        assert_same_rows(
            written_rows,
            [row[:-1] for row in split_rows if row.split_name == split_name],
        )


def test_keyless_split_assigns_duplicate_rows_independently(spark):
    split_df = split_without_key(spark.range(10_000).selectExpr("1 AS x"), holdout=0.1)
    assert split_df.filter("split_name = 'holdout'").count() == pytest.approx(
        1000, abs=120
    )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    existing_checkpoint = checkpoint(spark.range(3))
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = {path for path in shared_dir.rglob("*") if path.is_file()}
    with scratch_space(spark):
        assert split_without_key(checkpoint(spark.range(5)), 0.5).count() == 5
    assert {path for path in shared_dir.rglob("*") if path.is_file()} == files_before
    assert checkpoint(existing_checkpoint).count() == 3


def test_validation_writes_every_row_unchanged(spark, odd_dir, tmp_path):
    model_input_validation(spark, odd_dir, str(tmp_path))
    for table in CHECKS_BY_TABLE:
        written_df = spark.read.parquet(f"{tmp_path}/{table}")
        assert written_df.filter("(status = 'accepted') != (reason = 'ok')").isEmpty()
        source_df = read_table(spark, odd_dir, table)
        assert_same_rows(
            written_df.drop("status", "reason").collect(), source_df.collect()
        )


def test_rejected_lines_and_files_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic exports, intentionally malformed.
    header = "competitor_id,gender,age,height,weight,no_of_reps"
    raw_lines = {
        (1, 1): header,
        (1, 2): '1,"M, tall",20,180,80.5,',
        (1, 3): "2,F,2.5,x,60,30",
        (1, 4): "",
        (1, 5): "3,F",
        (2, 1): header.replace("age", "Age"),
        (2, 2): "4,F,30,170,60,30",
        (3, 2): "5,F,30,170,60,30",
    }
    rows = [(*line_key, "gym", text) for line_key, text in raw_lines.items()]
    lines_df = create_local_df(spark, rows, table_schema("export_lines"))

    accepted_df = load_feed(lines_df, "gym_competitors", False, str(tmp_path))
    assert accepted_df.collect() == [(1, 2, 1, "M, tall", 20, 180.0, 80.5, None)]
    reasons = {(1, 3): "bad_age", (1, 5): "wrong_field_count", (3, 2): "no_header"}
    reasons |= {(2, 1): "bad_header", (2, 2): "bad_header"}
    quarantined_df = spark.read.parquet(f"{tmp_path}/lines/status=quarantined")
    assert_same_rows(
        quarantined_df.select("file_id", "line_no", "reason", "raw_text").collect(),
        [
            (*line_key, reason, raw_lines[line_key])
            for line_key, reason in reasons.items()
        ],
    )
    rejected_files = spark.read.parquet(f"{tmp_path}/refused_files").collect()
    assert_same_rows(rejected_files, [(2, "bad_header", 2), (3, "no_header", 1)])


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
