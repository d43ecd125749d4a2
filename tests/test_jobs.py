"""End-to-end tests that run the jobs in sequence through the CLI."""

import json
from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest

from riskloom.cli import main
from riskloom.jobs.end_to_end import EndToEndJob
from riskloom.jobs.load_store import load_feature_files, load_rows, rebuild_view
from riskloom.ml.network_training import NetworkSettings
from riskloom.sources.csv import write_csv
from riskloom.sources.raw_tables import ALL_TABLES
from riskloom.sources.scratch import create_scratch_database
from riskloom.sources.tables import read_tables, table_path
from riskloom.store.maintenance import ServingTable, VersionTable
from riskloom.store.views import NO_EXPIRY, FeatureService, Source
from tests.readings import VIEW, day, make_readings
from tests.support import Stop, assert_rows, sample_dir, inject_failure

LOAD_TIME = datetime(2022, 12, 7)


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, sample_dir("sf0.001"), ALL_TABLES)


def _run_cli(command):
    main(command.split())


def _read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")), ignore_index=True)


def _new_applicant_ids(tables):
    valid_df = tables["application_test"].where("code_gender IS DISTINCT FROM 'XNA'")
    return sorted(row.sk_id_curr for row in valid_df.collect())


def test_pipeline_from_raw_csv_to_predictions(tables, tmp_path):
    for name, df in tables.items():
        write_csv(df.toDF(*map(str.upper, df.columns)), f"{tmp_path}/{name}.csv")
    raw_args = f"--input {tmp_path} --format csv"
    train_dir = tmp_path / "train"
    test_dir = tmp_path / "test"
    csv_args = " ".join(f"{name}={tmp_path}/{name}.csv" for name in tables)
    _run_cli(f"ingest-csv --csv {csv_args} --output {tmp_path}/typed")
    _run_cli(
        f"build-features --input {tmp_path}/typed --debug-rows 2000 --output {train_dir}"
    )
    _run_cli(
        f"build-scoring-features {raw_args} --builder {train_dir}/builder.json --output {test_dir}"
    )
    assert list(_read_csv_folder(train_dir / "features").columns) == list(
        _read_csv_folder(test_dir / "features").columns
    )

    _run_cli(
        f"train-from-files --train {train_dir}/features --model {tmp_path}/model --hidden 8 4"
    )
    _run_cli(
        f"score-files --test {test_dir}/features --model {tmp_path}/model --output {tmp_path}/out"
    )
    predictions = _read_csv_folder(tmp_path / "out" / "predictions")
    assert list(predictions.columns) == ["sk_id_curr", "target"]
    assert sorted(predictions.sk_id_curr) == _new_applicant_ids(tables)


@pytest.fixture
def delivery(tmp_path):
    """Write the sample feature files to disk and return the CLI arguments for their paths."""
    lines = pd.read_parquet(table_path(sample_dir("sf0.001"), "feature_file_lines"))
    for file_name, file_lines in lines.sort_values("line_id").groupby("file_name"):
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_text("\n".join(file_lines.line_text))
    return f"--train {tmp_path}/train --test {tmp_path}/test"


def test_pipeline_from_feature_files_through_feature_store(spark, delivery, tmp_path):
    table = f"{create_scratch_database(spark)}.applicants"
    for _ in range(2):
        _run_cli(
            f"load-store {delivery} --table {table} --output {tmp_path}/load --load-time 2022-12-07"
        )
    new_applicants_df = spark.table(table).where("event_timestamp > created")

    store_args = f"--table {table} --cutoff 2023-01-01 --model {tmp_path}/model"
    _run_cli(f"train-from-store {store_args} --lookup-time 2023-01-01 --hidden 8")
    losses = json.loads((tmp_path / "model" / "losses.json").read_text())
    assert set(losses) == {"train", "validation"}
    _run_cli(
        f"score-store {store_args} --lookup-time 2025-01-01 --output {tmp_path}/out"
    )
    scored_ids = sorted(_read_csv_folder(tmp_path / "out" / "predictions").sk_id_curr)
    assert scored_ids == sorted({row.sk_id_curr for row in new_applicants_df.collect()})

    _run_cli(f"rebuild-view {delivery} --view {tmp_path}/view.json")
    retrieve_cmd = (
        f"retrieve --view {tmp_path}/view.json --table {table} --output {tmp_path}/set"
    )
    main(
        [
            *retrieve_cmd.split(),
            "--lookups",
            "SELECT sk_id_curr, event_timestamp FROM applicants",
        ]
    )
    retrieved_df = spark.read.parquet(f"{tmp_path}/set/rows")
    assert retrieved_df.exceptAll(
        spark.table(table).select(retrieved_df.columns)
    ).isEmpty()


def test_rows_exceeding_ttl_are_rejected_or_reported(spark, delivery, tmp_path):
    table = f"{create_scratch_database(spark)}.applicants"
    load_cmd = f"load-store {delivery} --table {table} --output {tmp_path}/load --load-time 2022-12-07"
    large_step_arg = f"--step-seconds {100 * 86_400}"
    with pytest.raises(ValueError, match="train rows would outrun the lifetime"):
        _run_cli(f"{load_cmd} {large_step_arg}")
    assert not spark.catalog.tableExists(table)

    _run_cli(f"{load_cmd} {large_step_arg} --lifetime-days 20000")
    train_cmd = (
        f"train-from-store --table {table} --cutoff 2023-01-01 --lookup-time 2022-12-07"
    )
    reports = []
    for ttl_days in (20_000, 3_650):
        _run_cli(
            f"{train_cmd} --model {tmp_path}/model --hidden 4 --epochs 1 --lifetime-days {ttl_days}"
        )
        reports.append(json.loads((tmp_path / "model" / "retrieval.json").read_text()))
    long_ttl_report, short_ttl_report = reports
    assert long_ttl_report["expired"] == 0 < short_ttl_report["expired"]
    assert (
        long_ttl_report["served"]
        == short_ttl_report["served"] + short_ttl_report["expired"]
    )


def test_exports_two_view_service_for_sql_and_parquet_entities(spark, tmp_path):
    source_df = make_readings(spark, [(1, 1, 1, 1.0), (1, 1, 2, 0.0)]).toDF(
        "who", "at", "loaded", "value"
    )
    source_df.write.parquet(f"{tmp_path}/source")
    source = Source(f"{tmp_path}/source", "at", "loaded", keys=("who",))
    no_expiry_view = replace(
        VIEW, name="ever", ttl=NO_EXPIRY, source=replace(source, created_time=None)
    )
    FeatureService((replace(VIEW, source=source), no_expiry_view)).save(
        spark, f"{tmp_path}/service.json"
    )
    timestamps = (
        "TIMESTAMP '2021-03-21 02:00:00+02:00', TIMESTAMP '2021-04-19 00:00:00Z'"
    )
    query = f"SELECT 1L AS key, explode(array({timestamps})) AS asked"
    spark.sql(query).write.parquet(f"{tmp_path}/entities")
    export_cmd = f"export-service --service {tmp_path}/service.json --time-column asked"
    for entities in (query, f"{tmp_path}/entities"):
        main(
            [*export_cmd.split(), "--output", f"{tmp_path}/set", "--entities", entities]
        )
        exported_df = spark.read.parquet(f"{tmp_path}/set/rows")
        assert exported_df.columns[2:] == [
            "readings_at",
            "readings_value",
            "ever_at",
            "ever_value",
        ]
        expected = [
            (1, day(1), day(1), 0.0, day(1), 1.0),
            (1, day(30), None, None, day(1), 1.0),
        ]
        assert_rows(exported_df, expected)


def test_maintenance_commands_are_idempotent(spark, tmp_path):
    make_readings(spark, [(1, 1, 1, 1.0), (1, 1, 2, 2.0)]).write.parquet(
        f"{tmp_path}/delivery"
    )
    VIEW.save(spark, f"{tmp_path}/view.json")
    view_arg = f"--view {tmp_path}/view.json"
    input_arg = f"--parquet {tmp_path}/delivery"
    table_arg = f"--table {create_scratch_database(spark)}.t"
    date_args = "--first 2021-03-20 --last 2021-03-22"
    for _ in range(2):
        _run_cli(f"copy-table {input_arg} {table_arg}")
        _run_cli(
            f"merge-delivery {view_arg} {input_arg} --label monday --folder {tmp_path}/versions"
        )
        _run_cli(f"reload-dates {view_arg} {input_arg} --folder {tmp_path}/dated")
        _run_cli(
            f"advance-serving {view_arg} {table_arg} --until 2021-04-01 --folder {tmp_path}/serving"
        )
        _run_cli(
            f"backfill {view_arg} {table_arg} {date_args} --folder {tmp_path}/daily"
        )
    outputs = {
        (2.0,): VersionTable(spark, f"{tmp_path}/versions", VIEW).read(),
        (1.0, 2.0): spark.read.parquet(f"{tmp_path}/dated"),
        (2.0, 2.0): spark.read.parquet(f"{tmp_path}/daily"),
    }
    for expected_values, df in outputs.items():
        assert_rows(df.select("value"), zip(expected_values))
    assert ServingTable(spark, f"{tmp_path}/serving", VIEW).run_ends() == [
        datetime(2021, 4, 1)
    ]


def test_tree_jobs_save_model_and_report(spark, delivery, tmp_path):
    _run_cli(
        f"train-trees --train {tmp_path}/train --model {tmp_path}/one --max-rounds 2"
    )
    report = json.loads((tmp_path / "one" / "report.json").read_text())
    assert set(report) == {"rows", "rounds", "test_auc", "seconds"}

    _run_cli(
        f"tune-trees --train {tmp_path}/train --model {tmp_path}/best --patience 2 --trials 2"
    )
    best_trial = spark.read.parquet(f"{tmp_path}/best/trials").where("is_best").first()
    saved_params = json.loads((tmp_path / "best" / "parameters.json").read_text())
    assert saved_params["settings"]["learning_rate"] == best_trial.learning_rate
    assert len(saved_params["curve"]) == best_trial.rounds + 2


def test_load_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "train.csv").write_text("id,y,age,income\n1,0,40,90000\n")
    (tmp_path / "test.csv").write_text("id,y,income,age\n2,,90000,40\n")
    table = f"{create_scratch_database(spark)}.t"
    input_args = f"--train {tmp_path}/train.csv --test {tmp_path}/test.csv"
    with pytest.raises(ValueError, match="unexpected headers"):
        _run_cli(f"load-store {input_args} --table {table} --output {tmp_path}/load")
    assert not spark.catalog.tableExists(table)


def test_load_rejects_unknown_source_type(spark):
    df = spark.range(1).selectExpr("id", "'review' AS source_type")
    with pytest.raises(Exception, match="no event clock for source type review"):
        load_rows(df, "id", f"{create_scratch_database(spark)}.t", LOAD_TIME)


def test_failed_run_resumes_from_first_incomplete_stage(spark, tables, tmp_path):
    table = f"{create_scratch_database(spark)}.applicants"
    settings = NetworkSettings(hidden=(8,))
    with inject_failure(EndToEndJob, "train"), pytest.raises(Stop):
        EndToEndJob(spark, tables, table, LOAD_TIME, str(tmp_path), settings).run()
    job_without_inputs = EndToEndJob(
        spark, {}, table, datetime(2030, 1, 1), str(tmp_path), settings
    )
    assert sorted(job_without_inputs.run().toPandas().sk_id_curr) == _new_applicant_ids(
        tables
    )
