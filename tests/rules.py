"""Plain-Python statements of the change-feed rules, row at a time, for checking the Spark jobs.

These follow the written rules directly (loops in request order, dictionaries for state)
so that they share no structure with the DataFrame plans they check.
"""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd

WS = "\t\n\x0b\f\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
MISSING = object()
NUMERIC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MANAGER = {"provider", "agent", "admin", "superuser"}
STAFF = {"admin", "superuser"}
CREATOR = {"provider", "admin", "superuser"}
ROLES = {"user", "provider", "agent", "admin", "superuser"}


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def rows(df: pd.DataFrame) -> list[dict]:
    out = []
    for r in df.to_dict("records"):
        out.append({k: (None if (v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA) else v)
                    for k, v in r.items()})
    return out


def trim(s):
    return s.strip(WS) if isinstance(s, str) else None


def parse(body):
    """JSON with NaN and Infinity read as numbers; None when the text is not JSON."""
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def get(obj, key):
    if not isinstance(obj, dict):
        return MISSING
    return obj.get(key, MISSING)


def number(x):
    if x is MISSING:
        return math.nan
    if x is None:
        return 0.0
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        t = trim(x)
        if t == "":
            return 0.0
        return float(t) if NUMERIC.match(t) else math.nan
    return math.nan


def finite(x):
    return not math.isnan(x) and not math.isinf(x)


def text(x):
    return x if isinstance(x, str) else None


def blank(x):
    return x is MISSING or x is None or x == ""


def truthy(x):
    if x is MISSING or x is None:
        return False
    if isinstance(x, bool):
        return x
    if isinstance(x, (int, float)):
        return x != 0
    if isinstance(x, str):
        return x != ""
    return True


def requests(root, actions):
    df = table(root, "api_requests")
    df = df[df["action"].isin(actions)].drop_duplicates("request_id").sort_values("request_id")
    return rows(df)


def users_by_id(root):
    return {u["id"]: u for u in rows(table(root, "users"))}


def owner_verifications(root):
    users = users_by_id(root)
    out = {}
    for r in requests(root, ["owner_verify"]):
        actor = users.get(r["actor_id"])
        body = parse(r["body"])
        target = text(get(body, "userId"))
        if actor is None or actor["role"] not in STAFF or target not in users:
            continue
        v = 1 if truthy(get(body, "verified")) else 0
        n = out.get(target, (None, 0))[1]
        out[target] = (v, n + 1)
    return {(k, v, n) for k, (v, n) in out.items()}


def favorite_toggles(root):
    users = users_by_id(root)
    boards = set(table(root, "billboards")["id"])
    present = {}
    for f in rows(table(root, "favorites")):
        present.setdefault((f["user_id"], f["billboard_id"]), f["created_at"])
    state = {k: True for k in present}
    for r in requests(root, ["favorite_toggle"]):
        board = text(get(parse(r["body"]), "billboardId"))
        if r["actor_id"] not in users or not board or board not in boards:
            continue
        key = (r["actor_id"], board)
        state[key] = not state.get(key, False)
        present[key] = r["received_at"]
    return {(u, b, present[(u, b)]) for (u, b), on in state.items() if on}


def customer_assignments(root):
    users = users_by_id(root)
    boards = {b["id"]: b for b in rows(table(root, "billboards"))}
    advs = {a["id"]: a for a in rows(table(root, "advertisers"))}
    out = {}
    for r in requests(root, ["billboard_assign_customer"]):
        actor = users.get(r["actor_id"])
        body = parse(r["body"])
        board = boards.get(text(get(body, "id")))
        if actor is None or actor["role"] not in MANAGER or board is None:
            continue
        if not (actor["role"] in STAFF or (actor["company_id"] is not None and actor["company_id"] == board["company_id"])):
            continue
        cid = get(body, "customerId")
        if blank(cid):
            new = None
        else:
            adv = advs.get(text(cid))
            if adv is None or board["company_id"] is None or adv["company_id"] != board["company_id"]:
                continue
            new = text(cid)
        n = out.get(board["id"], (None, None, 0))[2]
        out[board["id"]] = (new, r["received_at"], n + 1)
    return {(k,) + v for k, v in out.items()}


def advertiser_deletions(root):
    users = users_by_id(root)
    advs = {a["id"]: a for a in rows(table(root, "advertisers"))}
    tags = table(root, "billboards")["customer_id"].value_counts().to_dict()
    gone = {}
    for r in requests(root, ["customer_delete"]):
        actor = users.get(r["actor_id"])
        aid = text(get(parse(r["body"]), "id"))
        adv = advs.get(aid)
        if actor is None or actor["role"] not in MANAGER or adv is None or aid in gone:
            continue
        if actor["role"] in STAFF or (actor["company_id"] is not None and actor["company_id"] == adv["company_id"]):
            gone[aid] = r["request_id"]
    return {(a, rid, int(tags.get(a, 0))) for a, rid in gone.items()}


def company_creations(root):
    users = users_by_id(root)
    names = set(table(root, "companies")["name"])
    out = set()
    for r in requests(root, ["company_create"]):
        actor = users.get(r["actor_id"])
        body = parse(r["body"])
        raw = text(get(body, "name"))
        name = trim(raw)[:150] if raw is not None else None
        if actor is None or actor["role"] not in STAFF:
            out.add((r["request_id"], "forbidden", name, None))
        elif name is None or len(name) < 2:
            out.add((r["request_id"], "invalid", name, None))
        elif name in names:
            out.add((r["request_id"], "taken", name, None))
        else:
            names.add(name)
            kind = "agency" if get(body, "type") == "agency" else "provider"
            out.add((r["request_id"], "ok", name, kind))
    return out


def role_changes(root):
    users = users_by_id(root)
    roles = {k: u["role"] for k, u in users.items()}
    supers = sum(1 for u in users.values() if u["role"] == "superuser")
    out = set()
    for r in requests(root, ["role_change"]):
        actor = users.get(r["actor_id"])
        body = parse(r["body"])
        target, role = text(get(body, "userId")), text(get(body, "role"))
        if actor is None or actor["role"] != "superuser":
            outcome = "forbidden"
        elif role not in ROLES:
            outcome = "bad_role"
        elif target not in users:
            outcome = "not_found"
        elif roles[target] == "superuser" and role != "superuser" and supers <= 1:
            outcome = "last_superuser"
        else:
            outcome = "ok"
            supers += (role == "superuser") - (roles[target] == "superuser")
            roles[target] = role
        out.add((r["request_id"], outcome, target, role))
    return out


def approval_replay(root, valid_ids):
    users = users_by_id(root)
    boards = {b["id"]: dict(b) for b in rows(table(root, "billboards"))}
    touched = set()
    for r in requests(root, ["billboard_submit", "billboard_approve", "billboard_reject", "billboard_update"]):
        actor = users.get(r["actor_id"])
        body = parse(r["body"])
        b = boards.get(text(get(body, "id")))
        if b is None or actor is None:
            continue
        role = actor["role"]
        staff = role in STAFF
        manager = role in MANAGER and (staff or (actor["company_id"] is not None and actor["company_id"] == b["company_id"]))
        a = r["action"]
        if a == "billboard_submit":
            if not manager or b["approval_state"] not in ("draft", "rejected"):
                continue
            b["approval_state"], b["rejection_note"] = "pending", None
        elif a == "billboard_approve":
            if not staff:
                continue
            b["approval_state"], b["rejection_note"] = "approved", None
            b["reviewed_by"], b["reviewed_at"] = r["actor_id"], r["received_at"]
        elif a == "billboard_reject":
            note = trim(text(get(body, "note")))
            note = note[:500] if note else note
            if not staff or not note:
                continue
            b["approval_state"], b["rejection_note"] = "rejected", note
            b["reviewed_by"], b["reviewed_at"] = r["actor_id"], r["received_at"]
        else:
            if not manager or r["request_id"] not in valid_ids:
                continue
            if b["approval_state"] == "approved" and not staff:
                b["approval_state"] = "pending"
        b["updated_at"] = r["received_at"]
        touched.add(b["id"])
    return {(k, boards[k]["approval_state"], boards[k]["rejection_note"], boards[k]["reviewed_by"],
             boards[k]["reviewed_at"], boards[k]["updated_at"]) for k in touched}


def user_deletions(root):
    users = users_by_id(root)
    boards = rows(table(root, "billboards"))
    formats = rows(table(root, "billboard_formats"))
    favs = rows(table(root, "favorites"))
    supers = sum(1 for u in users.values() if u["role"] == "superuser")
    deleted = set()
    out = set()
    for r in requests(root, ["user_delete"]):
        actor = users.get(r["actor_id"])
        target = text(get(parse(r["body"]), "userId"))
        counts = (0, 0, 0)
        if actor is None or actor["role"] != "superuser":
            outcome = "forbidden"
        elif target == r["actor_id"]:
            outcome = "self"
        elif target not in users or target in deleted:
            outcome = "not_found"
        elif users[target]["role"] == "superuser" and supers <= 1:
            outcome = "last_superuser"
        else:
            outcome = "ok"
            deleted.add(target)
            supers -= users[target]["role"] == "superuser"
            owned = {b["id"] for b in boards if b["owner_id"] == target}
            fav = {(f["user_id"], f["billboard_id"]) for f in favs if f["user_id"] == target or f["billboard_id"] in owned}
            counts = (len(owned), sum(1 for f in formats if f["owner_id"] == target), len(fav))
        out.add((r["request_id"], outcome, target) + counts)
    return out


TYPES = {"hoarding", "banner", "digital_display"}
CATEGORIES = {"highway", "arterial", "local"}
AVAILABILITY = {"available", "pending", "booked"}
FACINGS = {"N", "NE", "E", "SE", "S", "SW", "W", "NW"}
IMAGE = re.compile(r"^data:image/(jpeg|png|webp);base64,[A-Za-z0-9+/=]+\Z")


def spelled(x):
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"))


def falsy(x):
    return x is MISSING or x is None or x == "" or x is False or (not isinstance(x, bool) and isinstance(x, (int, float)) and x == 0)


def listing_reason(body):
    b = parse(body)
    if not isinstance(b, dict):
        return "body"
    def g(k):
        return b.get(k, MISSING)

    def outside(k, lo, hi):
        x = number(g(k))
        return not finite(x) or (lo is not None and x < lo) or (hi is not None and x > hi)

    if falsy(g("title")) or len(trim(spelled(g("title")))) < 3 or len(spelled(g("title"))) > 120:
        return "title"
    if falsy(g("area")) or len(trim(spelled(g("area")))) < 2:
        return "area"
    if outside("lat", -90, 90):
        return "lat"
    if outside("lng", -180, 180):
        return "lng"
    if falsy(g("size")) or len(trim(spelled(g("size")))) < 2:
        return "size"
    if text(g("type")) not in TYPES:
        return "type"
    if text(g("category")) not in CATEGORIES:
        return "category"
    if outside("price", 0, 100_000_000):
        return "price"
    if outside("traffic", 0, None):
        return "traffic"
    if not blank(g("availability")) and text(g("availability")) not in AVAILABILITY:
        return "availability"
    if text(g("availability")) == "booked":
        s, e = number(g("bookingStart")), number(g("bookingEnd"))
        if not finite(s) or not finite(e) or e <= s:
            return "booking"
    if not blank(g("facing")) and text(g("facing")) not in FACINGS:
        return "facing"
    img = g("imageData")
    if not blank(img) and not (isinstance(img, str) and len(img) <= 1_600_000 and IMAGE.match(img)):
        return "image"
    return None


def validate_listings(root):
    return {(r["request_id"], r["action"], listing_reason(r["body"]) is None, listing_reason(r["body"]))
            for r in requests(root, ["billboard_create", "billboard_update"])}


EMAIL = re.compile("^[^@" + re.escape(WS) + "]+@[^@" + re.escape(WS) + "]+\\.[^@" + re.escape(WS) + "]+\\Z")


def signup_intake(root):
    emails = set(table(root, "users")["email"].str.lower())
    companies = {c["id"]: c["name"] for c in rows(table(root, "companies"))}
    names = set(companies.values())
    out = set()
    for r in requests(root, ["register"]):
        b = parse(r["body"])
        raw_email = text(get(b, "email"))
        email = trim(raw_email).lower() if raw_email is not None else None
        raw_name = text(get(b, "name"))
        name = trim(raw_name)[:100] if raw_name is not None else None
        account = text(get(b, "accountType"))
        role = account if account in ("provider", "agent") else "user"
        cid, cname, new = None, None, None
        outcome = None
        if email is None or not EMAIL.match(email) or len(email) > 200:
            outcome = "bad_email"
        elif not name:
            outcome = "no_name"
        elif email in emails:
            outcome = "email_taken"
        if role in ("provider", "agent"):
            given = text(get(b, "companyId"))
            if given:
                cid, cname, new = given, companies.get(given), False
                if outcome is None and given not in companies:
                    outcome = "no_company"
            else:
                raw_new = text(get(b, "newCompanyName"))
                cname = trim(raw_new)[:150] if raw_new is not None else None
                new = False
                if outcome is None and (cname is None or len(cname) < 2):
                    outcome = "no_company"
                elif outcome is None and cname in names:
                    outcome = "company_taken"
                if outcome is None:
                    names.add(cname)
                    new = True
        if outcome is None:
            outcome = "ok"
            emails.add(email)
        out.add((r["request_id"], outcome, email, name, role, cname, new))
    return out


def base36_id(prefix, n):
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    s = ""
    while True:
        n, d = divmod(n, 36)
        s = digits[d] + s
        if n == 0:
            break
    return prefix + s.rjust(10, "0")


def advertiser_changes(root):
    users = users_by_id(root)
    advs = {a["id"]: a for a in rows(table(root, "advertisers"))}
    out = set()
    for r in requests(root, ["customer_create", "customer_update"]):
        actor = users.get(r["actor_id"])
        b = parse(r["body"])
        create = r["action"] == "customer_create"
        target = None if create else text(get(b, "id"))
        adv = advs.get(target) if target is not None else None
        role = actor["role"] if actor else None
        company = (actor["company_id"] if actor else None) if create else (adv["company_id"] if adv else None)
        aid = base36_id("CUST-", r["request_id"]) if create else target
        fields = (None, None, None)
        if role not in MANAGER:
            outcome = "forbidden"
        elif create and actor["company_id"] is None:
            outcome = "forbidden"
        elif not create and adv is None:
            outcome = "not_found"
        elif not create and not (role in STAFF or (actor["company_id"] is not None and actor["company_id"] == adv["company_id"])):
            outcome = "forbidden"
        else:
            raw = text(get(b, "name"))
            name = trim(raw) if raw is not None else None
            budget = get(b, "budget")
            given = not blank(budget)
            x = number(budget)
            numeric = isinstance(budget, str) or (isinstance(budget, (int, float)) and not isinstance(budget, bool))
            good = numeric and finite(x) and x >= 0
            if not isinstance(b, dict) or raw is None or len(name) < 2 or len(raw) > 150 or (given and not good):
                outcome = "invalid"
            else:
                outcome = "ok"
                notes = trim(text(get(b, "notes")))
                notes = notes[:500] if notes else None
                fields = (name, math.floor(x + 0.5) if given else None, notes or None)
        out.add((r["request_id"], outcome, aid, company) + fields)
    return out


def format_changes(root):
    users = users_by_id(root)
    formats = {f["id"]: f for f in rows(table(root, "billboard_formats"))}
    deleted = set()
    out = set()
    for r in requests(root, ["format_create", "format_delete"]):
        actor = users.get(r["actor_id"])
        b = parse(r["body"])
        if r["action"] == "format_delete":
            target = text(get(b, "id"))
            f = formats.get(target)
            if f is not None and target not in deleted and f["owner_id"] == r["actor_id"]:
                deleted.add(target)
                out.add((r["request_id"], "ok", target, None, None, None, None, None))
            else:
                out.add((r["request_id"], "ignored", target, None, None, None, None, None))
            continue
        kind = text(get(b, "type"))

        def t(k):
            return trim(text(get(b, k)))

        if actor is None or actor["role"] not in CREATOR:
            out.add((r["request_id"], "forbidden", None, None, None, None, None, None))
        elif kind not in TYPES or (kind == "digital_display" and not (t("buildingName") and len(t("buildingName")) >= 2
                                                                     and t("resolution") and len(t("resolution")) >= 2)) \
                or (kind != "digital_display" and not (t("size") and len(t("size")) >= 2)):
            out.add((r["request_id"], "invalid", None, None, None, None, None, None))
        elif kind == "digital_display":
            dur = t("adDuration")
            out.add((r["request_id"], "ok", base36_id("FMT-", r["request_id"]), kind, None, t("buildingName")[:200],
                     t("resolution")[:50], dur[:100] if dur else None))
        else:
            out.add((r["request_id"], "ok", base36_id("FMT-", r["request_id"]), kind, t("size")[:60], None, None, None))
    return out


def company_backfill(root):
    users = {u["id"]: dict(u) for u in rows(table(root, "users"))}
    boards = {b["id"]: dict(b) for b in rows(table(root, "billboards"))}
    by_name = {c["name"]: c["id"] for c in rows(table(root, "companies"))}
    stored_user = {k: u["company_id"] for k, u in users.items()}
    stored_board = {k: b["company_id"] for k, b in boards.items()}

    def fallback(u):
        n = (u["name"] or "").strip(" ")
        return (n if n else u["email"]) + " — Co."

    for u in users.values():
        if u["role"] == "provider" and (u["company_name"] is None or u["company_name"].strip(" ") == ""):
            u["company_name"] = fallback(u)

    def inherit():
        for b in boards.values():
            if b["company_id"] is None and b["owner_id"] in users:
                b["company_id"] = users[b["owner_id"]]["company_id"]

    inherit()
    orphans = {b["owner_id"] for b in boards.values() if b["company_id"] is None}
    for k, u in users.items():
        if u["company_id"] is None and k in orphans:
            u["company_name"] = fallback(u)
    created = set()
    for u in users.values():
        if u["company_id"] is None and u["company_name"] is not None and u["company_name"].strip(" ") != "":
            if u["company_name"] not in by_name:
                by_name[u["company_name"]] = ("new", u["company_name"])
                created.add(u["company_name"])
            u["company_id"] = by_name[u["company_name"]]
    inherit()
    names = {v: k for k, v in by_name.items()}
    out = set()
    for k, u in users.items():
        if stored_user[k] is None and u["company_id"] is not None:
            name = names[u["company_id"]]
            out.add(("user", k, name, name in created))
    for k, b in boards.items():
        if stored_board[k] is None and b["company_id"] is not None:
            name = names[b["company_id"]]
            out.add(("billboard", k, name, name in created))
    return out
