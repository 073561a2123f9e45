"""Plain-Python sequential models of the shop's rules, one request at a time.

They read the same Parquet tables with pandas and apply each command in seq
order, the way the live shop handles requests, so the set-based Spark jobs
can be checked against them.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import os
import re
from decimal import Decimal

import pandas as pd

SETTLED = {"preparing", "manual_review", "shipped", "delivered"}
STATUS_MAP = {
    "approved": ("approved", "preparing", "approved"),
    "pending": ("pending", "pending_payment", "pending"),
    "in_process": ("pending", "pending_payment", "pending"),
    "in_mediation": ("pending", "pending_payment", "pending"),
    "rejected": ("failed", "payment_failed", "rejected"),
    "cancelled": ("failed", "payment_failed", "cancelled"),
    "refunded": ("refunded", "cancelled", "refunded"),
    "charged_back": ("chargeback", "manual_review", "cancelled"),
}


def table(loc: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(loc, f"{name}.parquet"))


def none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def header(sig, key):
    found = None
    for part in (sig or "").split(","):
        if "=" not in part:
            continue
        k, v = part.split("=", 1)
        k, v = k.strip(" "), v.strip(" ")
        if k == key and v != "":
            found = v
    return found


def js_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, str)):
        return str(v)
    if isinstance(v, float):
        return repr(v) if v != int(v) else str(int(v))
    return None


def parse_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def first_non_empty(*vals):
    for v in vals:
        if v is not None and v != "":
            return v
    return None


def notification_rows(loc):
    raw = table(loc, "notifications").drop_duplicates("seq").sort_values("seq")
    out = []
    for r in raw.itertuples():
        body = none(r.body)
        obj = parse_object(body) if body is not None else {}
        q = dict(r.query) if none(r.query) is not None else {}
        data = obj.get("data") if isinstance(obj, dict) else None
        b = obj or {}
        out.append(dict(
            seq=r.seq, received_at=r.received_at, x_request_id=none(r.x_request_id), x_signature=none(r.x_signature),
            sig_ts=header(none(r.x_signature), "ts"), sig_v1=header(none(r.x_signature), "v1"),
            body_ok=obj is not None,
            q_data_id=q.get("data.id"), q_type=q.get("type"), q_id=q.get("id"), q_topic=q.get("topic"),
            b_data_id=js_text(data.get("id")) if isinstance(data, dict) else None,
            b_type=js_text(b.get("type")), b_id=js_text(b.get("id")), b_topic=js_text(b.get("topic")),
        ))
    return out


def verify(n, secret: bytes):
    if not n["body_ok"]:
        return "malformed_body"
    if not n["x_signature"] or not n["x_request_id"]:
        return "missing_headers"
    if n["sig_ts"] is None or n["sig_v1"] is None:
        return "missing_ts_or_v1"
    data_id = first_non_empty(n["q_data_id"], n["b_data_id"], n["q_id"], n["b_id"]) or ""
    msg = f"id:{data_id};request-id:{n['x_request_id']};ts:{n['sig_ts']};"
    if hmac.new(secret, msg.encode(), hashlib.sha256).hexdigest() != n["sig_v1"]:
        return "bad_signature"
    return None


def positive_int(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", t):
        return None
    d = Decimal(t)
    return int(d) if d > 0 and d == d.to_integral_value() else None


def allocate_sequential(candidates, lines, stock):
    """candidates: ordered ids; lines: id -> [(product, qty)]; stock: product -> int (mutated)."""
    result = {}
    for c in candidates:
        ls = lines.get(c, [])
        failing = [p for p, q in ls if q > stock.get(p, 0)]
        if failing:
            result[c] = (False, min(failing))
        else:
            for p, q in ls:
                stock[p] = stock.get(p, 0) - q
            result[c] = (True, None)
    return result


def stock_lines(loc):
    products = table(loc, "products")
    stock = {int(r.id): int(r.stock) if none(r.stock) is not None else 0 for r in products.itertuples()}
    items = table(loc, "order_items")
    lines = {}
    for r in items.itertuples():
        if none(r.order_id) is None or none(r.product_id) is None or int(r.product_id) not in stock:
            continue
        lines.setdefault(int(r.order_id), []).append((int(r.product_id), int(r.quantity)))
    return stock, lines


def allocate_pending_orders(loc):
    stock, lines = stock_lines(loc)
    orders = table(loc, "shop_orders")
    pending = orders[(orders.status == "pending_payment") & orders.id.isin(list(lines))]
    pending = pending.sort_values(["created_at", "id"], na_position="first")
    ids = [int(i) for i in pending.id]
    return allocate_sequential(ids, lines, stock), stock, ids


def reconcile_sequential(loc, secret: bytes):
    """Outcome per distinct seq: (outcome, order_id, order_status, order_payment_status)."""
    orders = {int(r.id): {"status": none(r.status), "payment_status": none(r.payment_status)}
              for r in table(loc, "shop_orders").itertuples()}
    pays = table(loc, "payments")
    first = {}
    for r in pays.sort_values("id").itertuples():
        if none(r.order_id) is None:
            continue
        first.setdefault(int(r.order_id), {"id": int(r.id), "provider_id": none(r.provider_id), "status": none(r.status)})
    prov = table(loc, "provider_payments").drop_duplicates(["id", "valid_from"])
    versions = {}
    for r in prov.sort_values("valid_from").itertuples():
        versions.setdefault(r.id, []).append(r)
    stock, lines = stock_lines(loc)
    out = {}
    for n in notification_rows(loc):
        seq = n["seq"]
        reason = verify(n, secret)
        if reason:
            out[seq] = (reason, None, None, None)
            continue
        topic = first_non_empty(n["q_type"], n["b_type"], n["q_topic"], n["b_topic"])
        pid = first_non_empty(n["q_data_id"], n["b_data_id"], n["q_id"], n["b_id"])
        if topic != "payment":
            out[seq] = ("ignored_topic", None, None, None)
            continue
        if pid is None:
            out[seq] = ("missing_id", None, None, None)
            continue
        vs = [v for v in versions.get(pid, []) if v.valid_from <= n["received_at"]]
        if not vs:
            out[seq] = ("provider_not_found", None, None, None)
            continue
        v = vs[-1]
        oid = positive_int(none(v.external_reference))
        if oid is None:
            out[seq] = ("bad_external_reference", None, None, None)
            continue
        order = orders.get(oid)
        state = (order["status"], order["payment_status"]) if order else (None, None)
        if oid not in first:
            out[seq] = ("no_local_payment", oid, *state)
            continue
        if order is None:
            out[seq] = ("order_not_found", oid, None, None)
            continue
        fp = first[oid]
        status = none(v.status)
        if (fp["provider_id"] is not None and fp["provider_id"] == pid and fp["status"] == "approved"
                and order["payment_status"] == "approved" and order["status"] in SETTLED):
            outcome = "ignored_reversal" if status in ("refunded", "charged_back") else "replay"
            out[seq] = (outcome, oid, order["status"], order["payment_status"])
            continue
        fp["provider_id"] = pid
        if status == "approved":
            ls = lines.get(oid, [])
            if all(q <= stock.get(p, 0) for p, q in ls):
                for p, q in ls:
                    stock[p] -= q
                order["status"], order["payment_status"] = "preparing", "approved"
                outcome = "approved"
            else:
                order["status"], order["payment_status"] = "manual_review", "approved"
                outcome = "short"
            fp["status"] = "approved"
        elif status in STATUS_MAP:
            fp["status"], order["status"], order["payment_status"] = STATUS_MAP[status]
            outcome = "applied"
        else:
            outcome = "unmapped"
        out[seq] = (outcome, oid, order["status"], order["payment_status"])
    return out, stock


def cart_states_before(loc, requests):
    """For each (seq, user) request, the user's cart from commands with smaller seq."""
    log = table(loc, "cart_commands").drop_duplicates("seq").sort_values("seq")
    ids = set(int(i) for i in table(loc, "products")["id"].dropna())
    events = [("cmd", r.seq, r) for r in log.itertuples()] + [("req", seq, user) for seq, user in requests]
    events.sort(key=lambda e: (e[1], 0 if e[0] == "cmd" else 1))
    carts: dict = {}
    seen = {}
    for kind, seq, row in events:
        if kind == "req":
            seen[seq] = {p: q for (u, p), (q, _, _) in carts.items() if u == row}
            continue
        key = (row.user_id, none(row.product_id))
        q = none(row.quantity)
        q = int(q) if q is not None else None
        if row.op == "add":
            if key[1] is not None and q is not None and q > 0 and int(key[1]) in ids:
                if key in carts:
                    carts[key][0] += q
                else:
                    carts[key] = [q, row.ts, row.seq]
        elif row.op == "set":
            if key[1] is not None and q is not None and q >= 0 and key in carts:
                if q == 0:
                    del carts[key]
                else:
                    carts[key][0] = q
        elif row.op == "remove":
            if key[1] is not None:
                carts.pop(key, None)
        elif row.op == "clear":
            for k in [k for k in carts if k[0] == row.user_id]:
                del carts[k]
    return seen


def checkouts_sequential(loc):
    """seq -> (channel, lines, total, reason) for every checkout request."""
    reqs = table(loc, "order_requests")
    reqs = reqs[reqs.op == "checkout"]
    products = {int(r.id): r for r in table(loc, "products").itertuples()}
    users = set(int(i) for i in table(loc, "shop_users")["id"].dropna())
    carts = cart_states_before(loc, [(r.seq, r.user_id) for r in reqs.itertuples()])
    out = {}
    for r in reqs.itertuples():
        ch = none(r.channel)
        channel = "whatsapp" if ch is None else (ch if ch in ("whatsapp", "mercadopago") else None)
        cart = carts[r.seq]
        total = sum((products[int(p)].price * q for p, q in cart.items()), Decimal("0"))
        short = any(q > (int(products[int(p)].stock) if none(products[int(p)].stock) is not None else 0) for p, q in cart.items())
        if channel is None:
            reason = "bad_channel"
        elif not cart:
            reason = "empty_cart"
        elif short:
            reason = "out_of_stock"
        elif none(r.user_id) is None or int(r.user_id) not in users:
            reason = "unknown_user"
        elif total > Decimal("99999999.99"):
            reason = "total_overflow"
        else:
            reason = None
        out[r.seq] = (channel, len(cart), total if total <= Decimal("99999999.99") else None, reason)
    return out


JS_SPACE = "\t\n\x0b\x0c\r                  　﻿"
PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def js_trim(s):
    return s.strip(JS_SPACE) if isinstance(s, str) else None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if isinstance(v, str) and PLAIN.fullmatch(v):
        return Decimal(v)
    return None


def integer(v):
    d = number(v)
    return int(d) if d is not None and d == d.to_integral_value() else None


def cents(d):
    from decimal import ROUND_HALF_UP
    return None if d is None else Decimal(d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def local_ts(v):
    if not isinstance(v, str):
        return None
    t = re.sub(r"(Z|[+-][0-9]{2}:?[0-9]{2})$", "", js_trim(v))
    try:
        return pd.Timestamp(t).to_pydatetime()
    except ValueError:
        return None


def discount(p, o):
    import math
    return int(math.floor(100.0 * (1.0 - float(p) / float(o)) + 0.5))


def catalog_sequential(loc, versions=None):
    """Products after creates and updates in seq order: id -> (row dict, origin, changes).

    A list given as ``versions`` receives (seq, request ts, row) for every state.
    """
    prods = {}
    for r in table(loc, "products").itertuples(index=False):
        row = {k: none(v) if not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") else list(v) for k, v in r._asdict().items()}
        prods[int(row["id"])] = [row, "stored", 0]
        if versions is not None:
            versions.append((None, None, dict(row)))
    cats = set(int(i) for i in table(loc, "categories")["id"])
    reqs = table(loc, "api_requests").sort_values("seq")
    outcome = {}
    for r in reqs.itertuples():
        if r.route not in ("product_create", "product_update"):
            continue
        b = parse_object(none(r.body))
        if b is None:
            continue
        if r.route == "product_create":
            name, o, p = b.get("name"), number(b.get("original_price")), number(b.get("price"))
            st, cat = b.get("stock"), b.get("category_id")
            if not isinstance(name, str) or js_trim(name) == "":
                outcome[r.seq] = "invalid_name"
            elif o is None or o == 0 or ("price" in b and b["price"] is not None and p is None):
                outcome[r.seq] = "invalid_price"
            elif st is not None and integer(st) is None:
                outcome[r.seq] = "invalid_stock"
            elif cat is not None and integer(cat) not in cats:
                outcome[r.seq] = "unknown_category"
            elif integer(b.get("id")) in prods:
                outcome[r.seq] = "duplicate_id"
            else:
                outcome[r.seq] = None
                exp = local_ts(b.get("discount_expiration"))
                pf, of = (float(p) if p is not None else None), float(o)
                if pf is None or pf == 0 or pf >= of or (exp is not None and exp < r.ts):
                    price, disc = cents(Decimal(repr(of))), 0
                else:
                    price, disc = cents(Decimal(repr(pf))), discount(pf, of)
                stock = integer(st) if st is not None else None
                vis = False if stock == 0 else (True if "visible" not in b else b["visible"])
                prods[integer(b["id"])] = [{
                    "id": integer(b["id"]), "name": js_trim(name), "price": price, "original_price": cents(Decimal(repr(of))),
                    "discount_percentage": disc, "discount_expiration": exp, "stock": stock, "visible": vis,
                    "updated_at": r.ts, "description": js_trim(b.get("description")), "brand": js_trim(b.get("brand")),
                    "category_id": integer(cat) if cat is not None else None, "tags": b.get("tags"),
                }, "created", 1]
                if versions is not None:
                    versions.append((r.seq, r.ts, dict(prods[integer(b["id"])][0])))
            continue
        target = none(r.target_id)
        if target is None or int(target) not in prods:
            outcome[r.seq] = "unknown_product"
            continue
        if any(k in b and b[k] is not None and number(b[k]) is None for k in ("price", "original_price")):
            outcome[r.seq] = "invalid_price"
            continue
        if "stock" in b and b["stock"] is not None and integer(b["stock"]) is None:
            outcome[r.seq] = "invalid_stock"
            continue
        if "category_id" in b and b["category_id"] is not None and integer(b["category_id"]) not in cats:
            outcome[r.seq] = "unknown_category"
            continue
        outcome[r.seq] = None
        entry = prods[int(target)]
        cur = entry[0]
        changed = False
        for k in ("name", "description", "brand", "price", "original_price", "stock", "category_id", "tags", "visible"):
            if k not in b:
                continue
            v = b[k]
            if k in ("name", "description", "brand"):
                v = js_trim(v)
            elif k in ("price", "original_price"):
                v = cents(number(v))
            elif k in ("stock", "category_id"):
                v = integer(v) if v is not None else None
            elif k == "visible":
                v = v if isinstance(v, bool) else None
            if v != cur.get(k) or (v is None) != (cur.get(k) is None):
                changed = True
            cur[k] = v
        for k in ("image_url", "unit", "dimensions", "senasa", "rendimiento", "weight_grams", "organic"):
            if k in b:
                v = b[k] if not isinstance(b[k], bool) or k == "organic" else None
                if v != cur.get(k):
                    changed = True
                cur[k] = v
        if "price" in b and "original_price" in b:
            pf = float(number(b["price"])) if number(b["price"]) is not None else None
            of = float(number(b["original_price"])) if number(b["original_price"]) is not None else None
            exp = local_ts(b.get("discount_expiration")) if b.get("discount_expiration") is not None else None
            below = pf is not None and of is not None and pf < of
            if exp is not None and exp < r.ts:
                d, clear = 0, True
            elif below:
                d, clear = discount(pf, of), False
            else:
                d, clear = 0, not ("discount_expiration" in b and b["discount_expiration"] is None)
            if d != cur.get("discount_percentage"):
                changed = True
            cur["discount_percentage"] = d
            if clear:
                if cur.get("discount_expiration") is not None:
                    changed = True
                cur["discount_expiration"] = None
        if changed:
            cur["updated_at"] = r.ts
            entry[2] += 1
            if versions is not None:
                versions.append((r.seq, r.ts, dict(cur)))
    return prods, outcome


EMAIL = re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+")


def quotes_sequential(loc):
    """seq -> reason, or the list of matched product ids in line order."""
    prods = {int(r.id): r for r in table(loc, "products").itertuples() if none(r.visible) is True}
    out = {}
    for r in table(loc, "api_requests").itertuples():
        if r.route != "contact_quote":
            continue
        b = parse_object(none(r.body))
        if b is None:
            continue
        email, ids, q = b.get("email"), b.get("productIds"), b.get("quantity")
        if not isinstance(email, str) or not EMAIL.fullmatch(email):
            out[r.seq] = "invalid_email"
            continue
        if not isinstance(ids, list) or not ids:
            out[r.seq] = "no_products_selected"
            continue
        qi = integer(q)
        if qi is None or qi < 1:
            out[r.seq] = "invalid_quantity"
            continue
        wanted = set()
        for x in ids:
            t = js_text(x)
            n = positive_int(t) if t is not None else None
            if n is not None:
                wanted.add(n)
        if not wanted:
            out[r.seq] = "invalid_ids"
            continue
        found = sorted((prods[i].name, i) for i in wanted if i in prods)
        out[r.seq] = [i for _, i in found] if found else "not_found"
    return out


def accounts_sequential(loc, routes, tokens_verify=True, with_tokens=False):
    """Account requests one at a time.  Returns (per-seq results, users by id[, tokens])."""
    from datetime import timedelta

    users = {}
    for r in table(loc, "shop_users").itertuples(index=False):
        users[int(r.id)] = {k: none(v) for k, v in r._asdict().items()}
    by_email = {u["email"]: i for i, u in users.items() if u["email"] is not None}
    verified_by_token = set()
    tokens = []  # dicts: id, user, token, expires, used
    out = {}
    new_id = max([i for i in users] + [0])
    reqs = table(loc, "api_requests").sort_values("seq")
    for r in reqs.itertuples():
        if r.route not in routes:
            continue
        b = parse_object(none(r.body))
        if b is None:
            continue
        if r.route == "signup":
            new_id = max(new_id, integer(b.get("id")) or 0)
    for r in reqs.itertuples():
        if r.route not in routes:
            continue
        b = parse_object(none(r.body))
        if b is None:
            continue
        seq, ts = r.seq, r.ts
        if r.route == "signup":
            name, email = b.get("name"), b.get("email")
            if not isinstance(name, str) or name == "":
                out[seq] = "invalid_name"
            elif not isinstance(email, str) or not EMAIL.fullmatch(email):
                out[seq] = "invalid_email"
            elif email in by_email:
                out[seq] = "email_taken"
            else:
                uid = integer(b.get("id"))
                users[uid] = {"id": uid, "name": name, "email": email, "role": "customer", "status": "pending",
                              "verificado": False, "google_id": None, "avatar_url": None, "updated_at": None}
                by_email[email] = uid
                tokens.append({"id": integer(b.get("token_id")), "user": uid, "token": b.get("token"),
                               "expires": ts + timedelta(hours=24), "used": False})
                out[seq] = None
        elif r.route == "resend_verification":
            uid = by_email.get(b.get("email"))
            verified = uid is not None and (users[uid]["verificado"] is True) and (tokens_verify or uid not in verified_by_token or users[uid].get("_other"))
            if uid is None:
                out[seq] = "unknown_email"
            elif verified:
                out[seq] = "already_verified"
            else:
                tokens.append({"id": integer(b.get("id")), "user": uid, "token": b.get("token"),
                               "expires": ts + timedelta(hours=24), "used": False})
                out[seq] = None
        elif r.route == "verify_email":
            t = b.get("token")
            match = [k for k in tokens if isinstance(t, str) and k["token"] == t]
            if not match:
                out[seq] = ("invalid_token", None)
                continue
            k = next((k for k in match if not k["used"]), match[-1])
            if k["used"]:
                out[seq] = ("already_used", k["id"])
            elif ts > k["expires"]:
                out[seq] = ("expired", k["id"])
            else:
                k["used"] = True
                u = users[k["user"]]
                if not u["verificado"]:
                    verified_by_token.add(k["user"])
                u["verificado"], u["status"] = True, "active"
                out[seq] = (None, k["id"])
        elif r.route == "update_profile":
            present = [f for f in ("name", "phone", "document_number", "address", "city", "postal_code", "country") if f in b]
            uid = none(r.user_id)
            limits = {"document_number": 20, "address": 60, "city": 45, "postal_code": 12, "country": 45}
            if not present:
                out[seq] = "no_fields"
            elif uid is None or int(uid) not in users:
                out[seq] = "unknown_user"
            elif "phone" in b and not (isinstance(b["phone"], str) and re.fullmatch(r"\+?[0-9]{7,15}", re.sub(r"[ ()\-]", "", b["phone"]))):
                out[seq] = "invalid_phone"
            elif any(f in b and isinstance(b[f], str) and len(b[f]) > n for f, n in limits.items()):
                out[seq] = "too_long"
            else:
                for f in present:
                    users[int(uid)][f] = b[f]
                users[int(uid)]["updated_at"] = ts
                out[seq] = None
        elif r.route == "set_role":
            uid = none(r.target_id)
            if b.get("role") not in ("admin", "customer"):
                out[seq] = "invalid_role"
            elif uid is None or int(uid) not in users:
                out[seq] = "unknown_user"
            else:
                users[int(uid)]["role"] = b["role"]
                out[seq] = None
        elif r.route == "google_login":
            email = b.get("email")
            if not email:
                out[seq] = "no_email"
                continue
            name = " ".join(p for p in (b.get("given_name"), b.get("family_name")) if p is not None).strip(JS_SPACE)
            uid = by_email.get(email)
            if uid is None:
                new_id += 1
                uid = new_id
                users[uid] = {"id": uid, "email": email, "role": "customer", "status": "active", "updated_at": None}
                by_email[email] = uid
                users[uid]["_created"] = True
            else:
                users[uid]["updated_at"] = ts
            users[uid].update(name=name, avatar_url=b.get("picture"), google_id=b.get("sub"), verificado=True, _other=True)
            out[seq] = None
        elif r.route == "google_sync":
            uid = none(r.user_id)
            u = users.get(int(uid)) if uid is not None else None
            if u is None or u.get("google_id") is None:
                out[seq] = "not_linked"
            elif all(b.get(k) is None for k in ("given_name", "family_name", "picture")):
                out[seq] = "no_data"
            else:
                name = " ".join(p for p in (b.get("given_name"), b.get("family_name")) if p is not None).strip(JS_SPACE)
                u.update(name=name, avatar_url=b.get("picture"), verificado=True, updated_at=ts, _other=True)
                out[seq] = "synced"
    return (out, users, tokens) if with_tokens else (out, users)


def stock_edits(loc):
    """(seq, product, stock) of every accepted catalog request that sets a stock."""
    _, outcome = catalog_sequential(loc)
    edits = []
    for r in table(loc, "api_requests").itertuples():
        if r.seq in outcome and outcome[r.seq] is None:
            b = parse_object(none(r.body))
            if r.route == "product_create" or "stock" in b:
                product = b["id"] if r.route == "product_create" else r.target_id
                edits.append((r.seq, int(product), integer(b["stock"]) or 0 if b.get("stock") is not None else 0))
    return edits


def provider_events(loc, secret: bytes):
    """(seq, received_at, provider payment id, provider version, order id) of every authentic payment event that names an order."""
    versions = {}
    for v in table(loc, "provider_payments").drop_duplicates(["id", "valid_from"]).sort_values("valid_from").itertuples():
        versions.setdefault(v.id, []).append(v)
    for n in notification_rows(loc):
        topic = first_non_empty(n["q_type"], n["b_type"], n["q_topic"], n["b_topic"])
        pid = first_non_empty(n["q_data_id"], n["b_data_id"], n["q_id"], n["b_id"])
        seen = [v for v in versions.get(pid, []) if v.valid_from <= n["received_at"]]
        if verify(n, secret) or topic != "payment" or pid is None or not seen:
            continue
        order = positive_int(none(seen[-1].external_reference))
        if order is not None:
            yield n["seq"], n["received_at"], pid, seen[-1], order
