"""Every cleaning rule removes some rows of the stored tables, and the rows
removed plus the rows kept add up to the input."""

from custodia.plans import clean


def test_rules_fire_and_counts_add_up(spark, sf001):
    audit = {r.rule: r for r in clean.rule_removal_audit(spark, sf001).collect()}
    never = {"missing_stay"}  # stay start times are never null in these tables
    for name, row in audit.items():
        if name not in never:
            assert row.rows_removed > 0, name
    total = spark.read.parquet(f"{sf001}/bookings.parquet").count()
    kept = clean.clean_histories(spark, sf001).count()
    assert kept > 0.8 * total
    assert kept + sum(r.rows_removed for r in audit.values()) == total


def test_larger_tables_have_more_tasks_not_larger_ones(spark, sf0001, monkeypatch):
    raw = spark.read.parquet(f"{sf0001}/bookings.parquet")
    monkeypatch.setattr(clean, "TASK_STINTS", 50)
    assert clean.prepare_raw(raw).rdd.getNumPartitions() == -(-raw.count() // 50)


def test_audit_runs_the_cleaning_sequence_once(spark, sf0001, capsys):
    clean.clean_histories(spark, sf0001).explain()
    once = capsys.readouterr().out.count("Window [")
    clean.rule_removal_audit(spark, sf0001).explain()
    assert 0 < capsys.readouterr().out.count("Window [") <= once
