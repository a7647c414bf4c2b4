import datetime as dt
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from netreach.plans import panel

SPEEDS = "date date, mhi_class string, speed double"


def check(found, rows):
    """Every percentile's rank is within one percent of its fraction."""
    values = defaultdict(list)
    for date, kind, speed in rows:
        if speed is not None:
            values[f"{date:%Y-%m}", kind].append(speed)
            values[f"{date:%Y}", kind].append(speed)
    found = {(r.period, r.mhi_class): r for r in found.collect()}
    assert set(found) == set(values)
    for key, own in values.items():
        own.sort()
        assert found[key].n == len(own)
        for name, f in zip(panel.QUANTILE_NAMES, panel.QUANTILES):
            p = found[key][name]
            assert bisect_left(own, p) <= (f + 0.01) * len(own) and bisect_right(own, p) >= (f - 0.01) * len(own)


def test_new_days_are_added_to_the_summaries(spark, tmp_path):
    out = str(tmp_path / "summaries")
    day = lambda n: dt.date(2022, 12, 20) + dt.timedelta(n)
    rows = [(day(i % 60), ("low", "high")[i % 3 % 2], None if i % 50 == 0 else float(i * 7919 % 10007) ** 1.5) for i in range(60_000)]
    early, late = ([r for r in rows if (r[0] < day(40)) == side] for side in (True, False))
    write = lambda part: panel.write_speed_summaries(spark.createDataFrame(part, SPEEDS), out)
    write(early)
    check(panel.period_percentiles(panel.read_speed_summaries(spark, out)), early)
    kept = {p: os.stat(os.path.join(out, p)).st_mtime_ns for p in os.listdir(out) if p.startswith("date=")}
    write(late)
    write(late)
    check(panel.period_percentiles(panel.read_speed_summaries(spark, out)), rows)
    assert all(os.stat(os.path.join(out, p)).st_mtime_ns == before for p, before in kept.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_of_the_panel(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    speeds = panel.daily_speed(spark, folder).join(panel.unit_classes(spark, folder), "unit_id")
    check(panel.period_speed_percentiles(spark, folder), [(r.date, r.mhi_class, r.speed) for r in speeds.collect()])


def test_no_speeds(spark, tmp_path):
    out = str(tmp_path / "none")
    panel.write_speed_summaries(spark.createDataFrame([(dt.date(2023, 1, 1), "low", None)], SPEEDS), out)
    assert panel.period_percentiles(panel.read_speed_summaries(spark, out)).count() == 0
