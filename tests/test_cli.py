from rowkeeper.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"reconcile_order_totals", "validate_order_tables", "stream_order_totals"} <= listed
    assert listed == set(jobs())


def test_runs_a_job_into_parquet(spark, small, tmp_path):
    out = str(tmp_path / "reconciled")
    main(["reconcile_order_totals", small, "--out", out])
    orders = spark.read.parquet(f"{small}/order_headers.parquet").count()
    assert spark.read.parquet(out).count() == orders
