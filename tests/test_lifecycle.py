"""The lifecycle run reports every stage and skips all work when inputs are unchanged."""

from tabml.plans import lifecycle


def test_second_run_skips_unchanged_stages(spark, small_dir):
    first = lifecycle.full_lifecycle_run(spark, small_dir).collect()
    assert [r.stage for r in first] == ["fingerprint", "prepare", "train", "drift", "retrain", "promote"]
    assert all(r.status in ("ran", "skipped") for r in first)
    second = lifecycle.full_lifecycle_run(spark, small_dir).collect()
    assert second[0].detail == "changed: none"
    assert [r.status for r in second[1:]] == ["skipped"] * 5
