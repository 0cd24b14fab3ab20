"""A hand-made request log with known answers.

All addresses, agents and URLs below are made up for the tests.  ``B`` is a
desktop browser agent.  Every row is for ``main.example``.
"""

import datetime as dt

from pyspark.sql import SparkSession

from webtraffic.schema import DOMAINS, REQUESTS

SALT = "fixture-salt-0123456789abcdef"
TOKEN = "fixture-token"
B = "Mozilla/5.0 (X11; Linux x86_64) Firefox/128.0"
DOMAIN = "main.example"


def _t(s):
    return dt.datetime.fromisoformat(s)


# request_id, ts, remote_addr, cf_connecting_ip, request_uri, referer, user_agent
ROWS = [
    (1, "2024-03-01 08:00:00", "192.0.2.1", None, "/", None, B),
    (2, "2024-03-01 08:00:05", "192.0.2.1", None, "/", "", B),
    (3, "2024-03-01 09:30:00", "192.0.2.1", None, "/old", "https://a.example/", B),
    (4, "2024-03-01 09:45:00", "192.0.2.2", None, "/old?x=1", "https://a.example/", B),
    (5, "2024-03-01 10:00:00", "192.0.2.1", None, "/", None, "curl/8.5.0"),
    (6, "2024-03-01 23:59:59", "192.0.2.3", None, None, None, B),
    (7, "2024-03-02 00:00:00", "192.0.2.3", None, "", None, B),
    (8, "2024-03-02 12:00:00", "192.0.2.9", None, "/?stats=fixture-token", None, B),
    (9, "2024-03-02 12:01:00", "192.0.2.9", None, "/?stats=wrong", " ", B),
    (10, "2024-03-04 03:00:00", "192.0.2.4", None, "/", None, None),
    (11, "2024-03-04 03:10:00", "192.0.2.5", None, "/robots.txt", "https://b.example/", "Mozilla/5.0 (compatible; Googlebot/2.1)"),
    (12, "2024-03-05 18:00:00", "198.51.100.1", "203.0.113.1", "/", None, B),
    (13, "2024-03-05 18:05:00", "198.51.100.1", "203.0.113.2", "/", None, B),
    (14, "2024-03-05 18:10:00", None, "", "/old", "https://b.example/", B),
]


def requests_df(spark: SparkSession):
    rows = [
        (rid, _t(t), _t(t), DOMAIN, addr, cf, DOMAIN, uri, ref, ua, None)
        for rid, t, addr, cf, uri, ref, ua in ROWS
    ]
    return spark.createDataFrame(rows, REQUESTS)


def domains_df(spark: SparkSession, behind_proxy: bool = False):
    return spark.createDataFrame([(1, DOMAIN, TOKEN, behind_proxy, None, None)], DOMAINS)
