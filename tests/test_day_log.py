import datetime as dt

from planloom.operators import changes
from planloom.operators.day_log import DayLog
from planloom.tables import read_table

NOW = dt.datetime(2025, 2, 15, 12)


def test_expiry_rewrites_only_the_day_of_the_cutoff(spark, data_root, scratch_dir):
    given = read_table(spark, f"{data_root}/odd", "change_log")
    log = DayLog.create(given, f"{scratch_dir}/log")
    assert sorted(map(str, log.read().collect())) == sorted(map(str, given.collect()))
    before = log.listing()
    for days in (30, 60, 20):  # the second finds nothing left to remove
        removed = log.expire(NOW, days)
        expected = changes.expire_changes(given, NOW, min(days, 30))
        assert sorted(map(str, log.read().collect())) == sorted(map(str, expected.collect()))
        after = log.listing()
        assert removed == sum(n for _, n in before.values()) - sum(n for _, n in after.values())
        assert (removed > 0) == (days != 60)
        cutoff = f"{NOW - dt.timedelta(days=days):%Y-%m-%d}"
        assert all(after[day] == before[day] for day in after if day != cutoff)
        before = after


def test_log_without_rows(spark, data_root, scratch_dir):
    log = DayLog.create(read_table(spark, f"{data_root}/odd", "change_log").limit(0), f"{scratch_dir}/log")
    assert (log.expire(NOW, 1), log.read().count()) == (0, 0)
