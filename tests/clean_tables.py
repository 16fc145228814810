"""A small synthetic dataset with no data quality issues, so every check passes and every metric is certified."""

from datetime import date, datetime

from tests.odd_tables import REGISTRY

_LOADED_AT = datetime(2026, 4, 1)
_MONTHS = (1, 2, 3)

CLEAN_TABLES = {
    "metric_registry": REGISTRY,
    "users": [
        (user, date(2026, 1, 1), "NZ", "search", _LOADED_AT) for user in (1, 2, 3)
    ],
    "usage_events": [
        (
            month * 1000 + day * 10 + user,
            user,
            datetime(2026, month, day, 9),
            "sync",
            10**8 * user,
            _LOADED_AT,
        )
        for month, day in [(1, 5), (1, 6), (2, 10), (3, 30)]
        for user in (1, 2, 3)
    ],
    "subscriptions": [
        (month * 10 + user, user, "pro", date(2026, month, 1), 24.0, _LOADED_AT)
        for month in _MONTHS
        for user in (1, 2)
    ],
    "refunds": [
        (1, 11, date(2026, 1, 1), 6.5, _LOADED_AT),
        (2, 22, date(2026, 2, 1), 24.0, _LOADED_AT),
    ],
}
