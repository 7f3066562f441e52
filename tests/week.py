"""A week of synthetic data for one call centre, small enough to calculate its KPIs by hand."""

from tests.builders import MAIN_SHORT, UNTRACKED, make_call, make_queue_report, split

WEEK_TABLES = {
    "raw_cdrs": [
        make_call("c1", "01-01 09:00:00", "01-01 09:00:05", 34),
        make_call("c2", "01-01 09:30:00", "01-01 09:30:05", 35, to_id=MAIN_SHORT),
        make_call("c3", "01-01 10:00:00", None, 0),
        make_call("c4", "01-01 23:59:59", None, 12),
        make_call("c5", "01-01 11:00:00", "01-01 11:00:05", 300, to_id=UNTRACKED),
        make_call("c6", "01-02 08:00:00", "01-02 08:00:05", 0),
        make_call("c7", "01-02 08:10:00", "01-02 08:10:05", None, to_id=MAIN_SHORT),
        make_call("c8", "01-07 12:00:00", None, None),
    ],
    "raw_queue_splits": [
        split("en", "english", "01-01", 1),
        split("fr", "french", "01-01", 1),
        split("ai1", "ai", "01-01", 1),
        split("ai2", "ai", "01-01", 1),
        split("en", "english", "01-01 09:00", 99, "hour"),
        split("en", "english", "01-02", 2),
        split("fr", "french", "01-02", 1),
        split("other", "unknown", "01-07", 5),
        split("en", "english", "01-08", 7),
        split("en", "english", "02-05", 2),
    ],
    "raw_queue_stats": [
        make_queue_report(
            "en", "english", "01-01", abandoned_calls=1, average_talk_time=150
        ),
        make_queue_report(
            "fr", "french", "01-01", abandoned_calls=0, average_talk_time=90
        ),
        make_queue_report(
            "ai1", "ai", "01-01", abandoned_calls=0, average_talk_time=30
        ),
        make_queue_report(
            "ai2", "ai", "01-01", abandoned_calls=1, average_talk_time=45
        ),
        make_queue_report(
            "en", "english", "01-01", "01-07", abandoned_calls=50, average_talk_time=999
        ),
    ],
}
