"""The role stream against handling made-up calls one by one, however they are cut into batches."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from custodia.schemas import SCHEMAS
from custodia.sources.tables import Tables
from custodia.streaming import role_stream
from tests.fixtures import GRANTS, Seed, ts

MOVES = {"Student": ("TA", "Instructor", "Admin"), "TA": ("Instructor", "Admin")}


def made_up_calls(n: int) -> list[tuple]:
    """Role calls in order of arrival, with seqs that disagree with it and some equal times."""
    rng = random.Random(11)
    seqs = rng.sample(range(1, 10 * n), n)
    out = []
    for i, seq in enumerate(seqs):
        op = rng.choice(role_stream.OPERATIONS)
        body = ({"requested_role": rng.choice(["TA", "Instructor", "Admin", "Admin", "Dean"]),
                 "reason": rng.choice(["made-up reason"] * 4 + ["no"])} if op == "request_role"
                else {"request_id": rng.choice([*range(1, 3 + i // 5), "x"])})
        at = ts(100) + dt.timedelta(seconds=i // 2)
        # Mostly the Admin decides and others ask.
        actor = rng.choice([None, 2, *range(3, 9)] if op == "request_role" else [1] * 8 + [*range(2, 9)])
        out.append((seq, at, at, actor, op, json.dumps(body)))
    return sorted(out, key=lambda c: (c[2], c[0]))


def one_by_one(calls: list[tuple], roles: dict[int, str]) -> tuple[list[tuple], dict, dict]:
    requests: dict[int, list] = {}
    outcomes = []
    for seq, _, _, actor, op, text in calls:
        body, role, number = json.loads(text), roles.get(actor), None
        allowed = (role, op) in GRANTS and not (role == "Admin" and op == "request_role")
        if op == "request_role":
            reason = ("ROLE_DENIED" if not allowed or role not in MOVES
                      else "INVALID_ROLE" if body["requested_role"] not in MOVES[role]
                      else "REASON_TOO_SHORT" if len(body["reason"]) < 5 else None)
            if reason is None:
                number = len(requests) + 1
                requests[number] = [actor, body["requested_role"], "Pending"]
        else:
            number = body["request_id"] if isinstance(body["request_id"], int) else None
            request = requests.get(number)
            reason = ("ROLE_DENIED" if not allowed else "BAD_INPUT" if number is None
                      else "REQUEST_NOT_PENDING" if not request or request[2] != "Pending" else None)
            if reason is None:
                request[2] = "Approved" if op == "approve_role_request" else "Denied"
                if request[2] == "Approved":
                    roles[request[0]] = request[1]
        outcomes.append((seq, op, reason, number))
    return sorted(outcomes), roles, requests


@pytest.mark.parametrize("cuts", [[], [20, 21, 70]])
def test_stream_equals_one_by_one(spark, tmp_path, monkeypatch, cuts):
    seed = Seed(spark)
    for name in role_stream.STATE:
        getattr(seed, name).write.parquet(str(tmp_path / "start" / f"{name}.parquet"))
    root, landing, checkpoint = (str(tmp_path / d) for d in ("out", "landing", "checkpoint"))
    role_stream.prepare(Tables(spark, str(tmp_path / "start")), root, parts=4)
    calls = made_up_calls(120)
    slices = [calls[a:b] for a, b in zip([0, *cuts], [*cuts, len(calls)])]
    stopped = []
    write = role_stream.write_batch

    def stop_once(df, folder, name, batch_id):
        # The second batch breaks off after its tables are written, and is tried again.
        if name == "outcomes" and batch_id == 1 and not stopped:
            stopped.append(batch_id)
            raise InterruptedError("stopped")
        write(df, folder, name, batch_id)

    monkeypatch.setattr(role_stream, "write_batch", stop_once)
    for i, part in enumerate(slices):
        # Each slice also brings a second copy of an earlier call.
        rows = part + [slices[i - 1][0]] if i else part + part[:1]
        spark.createDataFrame(rows, SCHEMAS["portal_requests"]).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            try:
                role_stream.start(spark, landing, root, checkpoint, seed.proc_grants).awaitTermination()
                break
            except Exception as error:
                assert "stopped" in str(error)
    assert bool(stopped) == bool(cuts)

    expected, roles, requests = one_by_one(calls, {r.user_id: r.role for r in seed.user_accounts.collect()})
    assert sorted(map(tuple, role_stream.outcomes(spark, root).collect())) == expected
    assert {r.user_id: r.role for r in role_stream.current(spark, root, "user_accounts").collect()} == roles
    assert {r.request_id: [r.user_id, r.requested_role, r.status]
            for r in role_stream.current(spark, root, "role_requests").collect()} == requests
    assert len([o for o in expected if o[1] == "approve_role_request" and o[2] is None]) > 3
