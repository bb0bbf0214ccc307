import shutil

import pytest

from tests.support import collect_sorted_rows
from tillwatch.cli import main
from tillwatch.jobs import all_jobs


@pytest.fixture
def run(spark, capsys):
    """Return a CLI runner that uses the test Spark session and returns stdout without spaces."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_placeholders_support_late_arriving_dimensions(run, five_sales_dir, tmp_path):
    run("load", tmp_path, five_sales_dir, "--placeholders")
    assert "|151.02|" in run(
        "sql", tmp_path, "SELECT sum(monto) FROM fact_transacciones"
    )
    assert "|dim_clientes|1|" in run("load", tmp_path, five_sales_dir, "--master-data")
    assert not run("superseded", tmp_path).strip()


def test_import_csv_infers_schema(run, tmp_path):
    (tmp_path / "any.csv").write_text("Price\n1.5\nN/A\n")
    assert "|Price|double|2|1|" in run(
        "import-csv", tmp_path / "any.csv", tmp_path / "table"
    )


@pytest.mark.parametrize(
    "mode", [(), ("--strict",), ("--resumable", "monday"), ("--increment", 1)]
)
def test_each_load_mode_populates_empty_warehouse(run, five_sales_dir, tmp_path, mode):
    run("load", tmp_path, five_sales_dir, *mode)
    assert "|52.02|" in run(
        "sql", tmp_path, "SELECT sum(monto) FROM fact_transacciones"
    )


def test_invalid_or_missing_sources_exit_with_error_message(run, awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="unchanged"):
        run("load", tmp_path, awkward_dir, "--strict")
    with pytest.raises(SystemExit, match="missing from .*transaction_records"):
        run("etl", tmp_path, "--from", tmp_path / "nowhere")


def test_job_accepts_parameters_and_writes_output(spark, run, five_sales_dir, tmp_path):
    job = "impossible_travel_alerts"
    output = tmp_path / "alerts"
    assert "south" not in run("run", job, five_sales_dir, "--set", "within=89")
    run("run", job, five_sales_dir, "--set", "within=90", "--output", output)
    alerts_df = spark.read.parquet(str(output))
    assert collect_sorted_rows(alerts_df.select("town", "gap_minutes")) == [
        ("south", 1.5)
    ]
    with pytest.raises(SystemExit, match="no parameter speed"):
        run("run", job, five_sales_dir, "--set", "speed=1")


def test_stream_once_processes_available_files(run, five_sales_dir, tmp_path):
    source_dir = tmp_path / "inbox" / "transaction_records"
    source_dir.mkdir(parents=True)
    shutil.copy(f"{five_sales_dir}/transaction_records.parquet", source_dir)
    stdout = run(
        "stream",
        "indicators",
        five_sales_dir,
        source_dir.parent,
        tmp_path / "job",
        "--once",
    )
    assert "|Online|99.00|1|1|0.1|" in stdout


def test_jobs_command_lists_all_jobs(run):
    assert [line.split(":")[0] for line in run("jobs").splitlines()] == list(all_jobs())
