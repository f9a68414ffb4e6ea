"""Silent periods of products: equal to a plain count, and each reported once."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

from shelfstat.plans.messages import silent_products_job
from shelfstat.sources.messages import MESSAGE_SCHEMA, read_messages, stream_message_folder
from shelfstat.streaming import silence
from shelfstat.streaming.product_feed import await_all
from tests.plain_messages import decode

START = dt.datetime(2026, 1, 1)
LIMIT = dt.timedelta(days=30)


def _periods(messages) -> set[tuple]:
    """Silent periods of (broker time, body) pairs, in plain Python."""
    times = defaultdict(list)
    for time, body in messages:
        product = decode(body)[0]
        if product is not None:
            times[product].append(time)
    now = max(time for time, _ in messages)
    found = set()
    for product, seen in times.items():
        seen.sort()
        for last, following in zip(seen, [*seen[1:], None]):
            if (following or now) - last > LIMIT:
                found.add((product, last, following))
    return found


def _message(number: int, time: dt.datetime, body: bytes | None) -> tuple:
    return number, "feed", 0, number, time, body


def test_periods_match_plain_python(spark, sf_medium, odd_dir):
    for root in (sf_medium, odd_dir):
        rows = [(r.kafka_ts, r.value and bytes(r.value)) for r in read_messages(spark, root).collect()]
        got = [tuple(r) for r in silent_products_job(spark, root).collect()]
        assert len(got) == len(set(got)) and set(got) == _periods(rows)


def test_each_period_is_reported_once_and_while_it_lasts(spark, scratch):
    # Made-up messages: a pause of exactly 30 days, a longer one, and a body that is no object.
    def at(days, product, extra=0):
        return START + dt.timedelta(days=days, microseconds=extra), json.dumps({"product_id": product}).encode()

    batches = [
        [at(0, "A"), at(0, "B"), at(0, "C"), at(30, "A")],
        [(START + dt.timedelta(days=31), b"no object"), (START, None)],
        [at(30, "C", 1), at(61, "A"), at(61, "A")],
        [at(15, "B"), at(62, "B")],  # the first one is late and moves the start of B's silence
    ]
    folders = [f"{scratch}/{name}" for name in ("periods", "reports", "checkpoint")]
    sent, reported = [], []
    for batch in batches:
        rows = [_message(len(sent) + i, *m) for i, m in enumerate(batch)]
        sent += batch
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/feed")
        for _ in range(2):  # a restart that finds nothing new reports nothing again
            await_all(silence.start_silent_products(stream_message_folder(spark, f"{scratch}/feed"), *folders))
        assert {tuple(r) for r in spark.read.parquet(folders[0]).collect()} == _periods(sent)
        reported.append(silence.reported_periods(spark, folders[1]).count())
    # B and C while they last, then A's second pause and C's new one, B's again from its new start.
    assert reported == [0, 2, 4, 5]
    rows = silence.reported_periods(spark, folders[1]).collect()
    assert len({(r.product_id, r.silent_from) for r in rows}) == len(rows)


def test_stretches_lose_no_pause(spark):
    rng = random.Random(3)
    rows = [(START + dt.timedelta(hours=rng.randrange(24 * 900)), json.dumps({"product_id": str(rng.randrange(40))}).encode()) for _ in range(900)]
    messages = spark.createDataFrame([_message(i, *row) for i, row in enumerate(rows)], MESSAGE_SCHEMA)
    assert {tuple(r) for r in silence.silent_periods(silence.mentions(messages)).collect()} == _periods(rows)
