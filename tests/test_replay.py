"""The replay of the whole request log against a plain walk through it, one request at a time.

Accounts, boards and requests are made up for the tests.
"""

import json
import random

import pytest

from hoardline.operators import backfill, replay
from hoardline.operators.requests import ACTION_ROLES, ACTION_TARGETS, COMPANY_ACTIONS, TENANT_ACTIONS
from hoardline.sources import load_all, write_tables
from tests import rules
from tests.rules import EMAIL, MANAGER, ROLES, STAFF, TYPES, base36_id, blank, finite, get, number, parse, text, trim, truthy
from tests.test_edge_cases import frame

NEW_IDS = {"billboard_create": "BB-", "customer_create": "CUST-", "format_create": "FMT-"}


def long_enough(b, key, n=2):
    return len(trim(text(get(b, key))) or "") >= n


class Walk:
    """All tables as dictionaries of rows by id, changed by one request after the other."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.t = {n: {r["id"]: dict(r) for r in rows} for n, rows in tables.items() if n != "favorites"}
        self.saved = {(r["user_id"], r["billboard_id"]) for r in tables["favorites"]}

    def denied(self, r, b):
        actor, action = self.t["users"].get(r["actor_id"]), r["action"]
        if action == "register":
            return None
        if actor is None:
            return "unknown_actor"
        if actor["role"] in MANAGER and actor["mfa_enabled"] == 0:
            return "mfa_required"
        if ACTION_ROLES[action] is not None and actor["role"] not in ACTION_ROLES[action]:
            return "role"
        if action in ACTION_TARGETS:
            key, table = ACTION_TARGETS[action]
            target = self.t[table].get(text(get(b, key)))
            if target is None:
                return "not_found"
            if action in TENANT_ACTIONS and actor["role"] not in STAFF and (actor["company_id"] is None or actor["company_id"] != target["company_id"]):
                return "tenant"
        return "tenant" if action in COMPANY_ACTIONS and not actor["company_id"] else None

    def last_superuser(self, target):
        return target["role"] == "superuser" and sum(u["role"] == "superuser" for u in self.t["users"].values()) <= 1

    def drop(self, table, ids):
        """Delete rows with all that belongs to them, and references to them."""
        for i in ids:
            del self.t[table][i]
        if table == "users":
            for owned in ("billboards", "billboard_formats"):
                self.drop(owned, [k for k, v in self.t[owned].items() if v["owner_id"] in ids])
            self.saved = {p for p in self.saved if p[0] not in ids}
        if table == "billboards":
            self.saved = {p for p in self.saved if p[1] not in ids}
        column = {"users": "reviewed_by", "advertisers": "customer_id", "billboard_formats": "format_id"}.get(table)
        for board in self.t["billboards"].values() if column else ():
            board[column] = None if board[column] in ids else board[column]

    def apply(self, r, b) -> bool:
        """Change the tables as the request asks; false where its content or the present state refuses it."""
        t, action, actor = self.t, r["action"], self.t["users"].get(r["actor_id"])
        key, table = ACTION_TARGETS.get(action, ("", ""))
        target = t[table][text(get(b, key))] if table else None
        fmt = get(b, "formatId")
        fmt = None if rules.falsy(fmt) else rules.spelled(fmt)
        if action in ("billboard_create", "billboard_update"):
            if rules.listing_reason(r["body"]) or (fmt is not None and fmt not in t["billboard_formats"]):
                return False
            if action == "billboard_update":
                requeued = target["approval_state"] == "approved" and actor["role"] not in STAFF
                target.update(approval_state="pending" if requeued else target["approval_state"], format_id=fmt)
        if action in ("billboard_create", "customer_create") and actor["company_id"] not in t["companies"]:
            return False
        if action in ("customer_create", "customer_update"):
            budget = get(b, "budget")
            numeric = isinstance(budget, (str, int, float)) and not isinstance(budget, bool)
            if not long_enough(b, "name") or len(b["name"]) > 150 or not (blank(budget) or numeric and finite(number(budget)) and number(budget) >= 0):
                return False
        if action == "format_create":
            kind = text(get(b, "type"))
            if kind not in TYPES or not all(long_enough(b, k) for k in (("buildingName", "resolution") if kind == "digital_display" else ("size",))):
                return False
        if action in NEW_IDS:
            table = {"billboard_create": "billboards", "customer_create": "advertisers", "format_create": "billboard_formats"}[action]
            new = base36_id(NEW_IDS[action], r["request_id"])
            t[table][new] = {"id": new, "company_id": actor["company_id"], "owner_id": r["actor_id"], "approval_state": "draft",
                             "customer_id": None, "format_id": fmt, "reviewed_by": None}
        elif action == "billboard_submit":
            if target["approval_state"] not in ("draft", "rejected"):
                return False
            target["approval_state"] = "pending"
        elif action in ("billboard_approve", "billboard_reject"):
            if action == "billboard_reject" and not long_enough(b, "note", 1):
                return False
            target.update(approval_state=action[10:] + ("d" if action[-1] == "e" else "ed"), reviewed_by=r["actor_id"])
        elif action == "billboard_assign_customer":
            customer = get(b, "customerId")
            found = t["advertisers"].get(text(customer))
            if not blank(customer) and (found is None or target["company_id"] is None or found["company_id"] != target["company_id"]):
                return False
            target["customer_id"] = None if blank(customer) else customer
        elif action in ("billboard_delete", "customer_delete"):
            self.drop(table, {target["id"]})
        elif action == "format_delete":
            if target["owner_id"] != r["actor_id"]:
                return False
            self.drop(table, {target["id"]})
        elif action == "favorite_toggle":
            self.saved ^= {(r["actor_id"], target["id"])}
        elif action == "owner_verify":
            target["verified"] = int(truthy(get(b, "verified")))
        elif action == "role_change":
            role = text(get(b, "role"))
            if role not in ROLES or (role != "superuser" and self.last_superuser(target)):
                return False
            target["role"] = role
        elif action == "user_delete":
            if target["id"] == r["actor_id"] or self.last_superuser(target):
                return False
            self.drop("users", {target["id"]})
        elif action == "company_create":
            return self.found_company(r, b, "name", "type")
        elif action == "register":
            email, account = (trim(text(get(b, "email"))) or "").lower(), text(get(b, "accountType"))
            company, members = None, account in ("provider", "agent")
            if not EMAIL.match(email) or len(email) > 200 or not long_enough(b, "name", 1) or email in {u["email"].lower() for u in t["users"].values()}:
                return False
            if members and (company := text(get(b, "companyId"))):
                if company not in t["companies"]:
                    return False
            elif members:
                if not self.found_company(r, b, "newCompanyName", "newCompanyType"):
                    return False
                company = base36_id("CO-", r["request_id"])
            new = base36_id("U-", r["request_id"])
            t["users"][new] = {"id": new, "email": email, "role": account if members else "user", "company_id": company, "verified": 0, "mfa_enabled": 0}
        return True

    def found_company(self, r, b, name, kind) -> bool:
        name = (trim(text(get(b, name))) or "")[:150]
        if len(name) < 2 or name in {c["name"] for c in self.t["companies"].values()}:
            return False
        new = base36_id("CO-", r["request_id"])
        self.t["companies"][new] = {"id": new, "name": name}
        return True

    def run(self, log: list[dict]) -> set[tuple]:
        out = set()
        for r in sorted({r["request_id"]: r for r in log}.values(), key=lambda r: r["request_id"]):
            b = parse(r["body"])
            reason = self.denied(r, b) or (None if self.apply(r, b) else "rule")
            named = base36_id("BB-", r["request_id"]) if r["action"] == "billboard_create" else text(get(b, "id"))
            board = self.t["billboards"].get(named) if r["action"].startswith("billboard_") else None
            out.add((r["request_id"], r["action"], reason, board and board["approval_state"]))
        return out


def compare(spark, root, log, tables, frames):
    walk = Walk(tables)
    want = walk.run(log)
    written = write_tables(replay.request_log_replay(frames["api_requests"], frames), root)
    out = {name: spark.read.parquet(path) for name, path in written.items()}
    got = {tuple(r) for r in out["result"].collect()}
    assert got == want, (sorted(got - want)[:8], sorted(want - got)[:8])
    for table, columns in {"users": ("role", "company_id", "verified"), "companies": ("name",), "billboard_formats": ("owner_id",), "advertisers": ("company_id",),
                           "billboards": ("approval_state", "customer_id", "format_id", "reviewed_by", "owner_id", "company_id")}.items():
        rows = {tuple(r) for r in out[table].select("id", *columns).collect()}
        assert rows == {(i, *(r.get(c) for c in columns)) for i, r in walk.t[table].items()}, table
    assert {tuple(r) for r in out["favorites"].select("user_id", "billboard_id").collect()} == walk.saved
    before = {tuple(r) for r in backfill.constraint_check({n: frames[n] for n in backfill.NOT_NULL}).collect()}
    after = {tuple(r) for r in backfill.constraint_check({n: out.get(n, frames[n]) for n in backfill.NOT_NULL}).collect()}
    assert after <= before
    return want, out


@pytest.mark.parametrize("seed", [1])
def test_a_log_full_of_conflicts(spark, tmp_path, seed):
    rng = random.Random(seed)
    companies = [{"id": f"CO-{i}", "name": f"Company {i}", "type": "provider", "created_at": 1} for i in range(3)]
    roles = ["superuser"] * 2 + ["admin"] * 2 + ["provider"] * 6 + ["agent"] * 3 + ["user"] * 4
    users = [{"id": f"u{i}", "email": f"u{i}@example.test", "name": "n", "role": role, "company_id": rng.choice(["CO-0", "CO-1", "CO-9", None]) if i > 3 else "CO-2",
              "mfa_enabled": int(i < 4 or rng.random() < 0.9), "failed_attempts": 0, "created_at": 1, "verified": 0} for i, role in enumerate(roles)]
    owner = lambda: rng.choice(users)["id"]
    formats = [{"id": f"f{i}", "owner_id": owner(), "type": "banner", "created_at": 1} for i in range(12)]
    advertisers = [{"id": f"a{i}", "company_id": f"CO-{i % 2}", "name": "nn", "created_at": 1} for i in range(10)]
    boards = [{"id": f"b{i}", "owner_id": owner(), "company_id": rng.choice(["CO-0", "CO-1"]), "customer_id": f"a{i % 10}", "title": "t", "area": "a", "lat": 1.0, "lng": 1.0,
               "size": "s", "type": "banner", "category": "local", "illuminated": 0, "price": 1, "traffic": 1, "availability": "available",
               "approval_state": rng.choice(["draft", "pending", "approved", "rejected"]), "reviewed_by": "u1", "format_id": f"f{i % 12}",
               "owner_verified": 0, "created_at": 1, "updated_at": 1} for i in range(30)]
    favorites = [{"user_id": f"u{i % 17}", "billboard_id": f"b{i}", "created_at": 1} for i in range(30)]
    listing = {"title": "A board", "area": "Town", "lat": 1, "lng": 2, "size": "4x4", "type": "banner", "category": "local", "price": 5, "traffic": 6}
    weights = {a: 1 if a in ("role_change", "user_delete", "customer_delete", "format_delete", "billboard_delete") else 5 for a in [*ACTION_ROLES, "register"]}
    log = []
    for i in range(700):
        action = rng.choices(list(weights), weights.values())[0]
        staff = action in ("billboard_approve", "billboard_reject", "company_create", "owner_verify", "role_change", "user_delete")
        body = {"id": rng.choice({"customer": advertisers, "format_": formats}.get(action.split("_")[0] if "customer_" in action[:9] else action[:7], boards))["id"],
                "billboardId": f"b{rng.randrange(32)}", "userId": f"u{rng.randrange(18)}", "role": rng.choice([*sorted(ROLES), "boss"]), "note": rng.choice(["no", " "]),
                "verified": rng.choice([True, 0]), "customerId": rng.choice([None, "", "a1", "a2", "a3", "a99"]), "budget": rng.choice([None, "5", -1]),
                "name": rng.choice(["Name A", "Name B", "x", "Company 1"]), "email": f"{rng.choice('uvw')}{rng.randrange(20)}@example.test",
                "accountType": rng.choice(["provider", "user"]), "companyId": rng.choice([None, "CO-1", "CO-8"]), "newCompanyName": rng.choice(["Name A", "Name C", "D" * 3]),
                **(listing if rng.random() < 0.9 else {}), "formatId": rng.choice([None, f"f{rng.randrange(13)}"])}
        actor = f"u{rng.randrange(4)}" if staff or rng.random() < 0.3 else f"u{rng.randrange(18)}"
        log.append({"request_id": i, "received_at": 1000 + i, "actor_id": None if action == "register" else actor, "action": action, "body": json.dumps(body)})
    log += log[:20]
    tables = {"users": users, "companies": companies, "billboards": boards, "billboard_formats": formats, "advertisers": advertisers, "favorites": favorites}
    frames = {n: frame(spark, n, rows) for n, rows in (tables | {"api_requests": log, "traffic_snapshots": [], "pending_snapshots": []}).items()}
    want, out = compare(spark, str(tmp_path), log, tables, frames)
    accepted = sorted(w[:2] for w in want if w[2] is None and w[1] not in replay.UNAUDITED)
    audited = [(r["created_at"] - 1000, r["action"].replace("unverify", "verify")) for r in out["audit"].orderBy("id").collect()]
    assert audited == accepted


def test_the_stored_log(spark, tmp_path, sf001):
    tables = {n: rules.rows(rules.table(sf001, n)) for n in ("users", "companies", "billboards", "billboard_formats", "advertisers", "favorites")}
    compare(spark, str(tmp_path), rules.rows(rules.table(sf001, "api_requests")), tables, load_all(spark, sf001))
