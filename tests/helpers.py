"""Small helpers to build typed input tables inside tests."""

import base64
import datetime as dt
import json
import os

from adtally.sources.tables import SCHEMAS


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def table(spark, name, rows):
    """A DataFrame of one declared table from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def click_url(payload) -> str:
    """A click pixel URL carrying a payload, padded the way the pixel log writes it."""
    raw = payload if isinstance(payload, (bytes, bytearray)) else json.dumps(payload).encode()
    enc = base64.urlsafe_b64encode(raw).decode().replace("=", "%3D")
    return f"/pixel?etype=ctr&payload={enc}&cb=1"


def hit(url, day="2024-02-01", t=0, agent="Mozilla/5.0", status=302, ip="1.1.1.1"):
    return {"hit_time": dt.datetime(2024, 2, 1, 10, 0, t), "date_key": day,
            "http": (url, status, agent, ip)}
