"""A plain sequential model of the request log, used to check the Spark replay."""

from __future__ import annotations


def replay_sequential(customers, orders, requests):
    """customers: list of dict(customer_id, name, email, created_at); orders: list of dict;
    requests: list of dict (distinct). Returns (customers, orders, rejected {request_id: reason})."""
    cust = {c["customer_id"]: dict(c) for c in customers}
    ords = {o["order_id"]: dict(o) for o in orders}
    next_c = max(cust, default=0)
    next_o = max(ords, default=0)
    rejected = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        op, cid, email = r["op"], r["customer_id"], r["email"]
        if op == "create_customer":
            name = r["name"]
            if name is None:
                rejected[r["request_id"]] = "missing_name"
            elif len(name) > 100:
                rejected[r["request_id"]] = "name_too_long"
            elif email is not None and len(email) > 100:
                rejected[r["request_id"]] = "email_too_long"
            elif email is not None and any(c["email"] == email for c in cust.values()):
                rejected[r["request_id"]] = "duplicate_email"
            else:
                next_c += 1
                cust[next_c] = {"customer_id": next_c, "name": name, "email": email,
                                "created_at": r["requested_at"]}
        elif op == "set_email":
            if cid not in cust:
                continue
            if email is not None and len(email) > 100:
                rejected[r["request_id"]] = "email_too_long"
            elif email is not None and any(c["email"] == email for k, c in cust.items() if k != cid):
                rejected[r["request_id"]] = "duplicate_email"
            else:
                cust[cid]["email"] = email
        elif op == "delete_customer":
            if cid not in cust:
                rejected[r["request_id"]] = "unknown_customer"
            else:
                del cust[cid]
                ords = {k: o for k, o in ords.items() if o["customer_id"] != cid}
        elif op == "create_order":
            amount = r["total_amount"]
            if cid is not None and cid not in cust:
                rejected[r["request_id"]] = "unknown_customer"
            elif amount is not None and amount < 0:
                rejected[r["request_id"]] = "negative_amount"
            else:
                next_o += 1
                ords[next_o] = {"order_id": next_o, "customer_id": cid, "order_date": r["requested_at"],
                                "total_amount": amount}
    return list(cust.values()), list(ords.values()), rejected


def history_sequential(customers, requests):
    """Rows (customer_id, version, name, email, valid_from, valid_to) from replaying ever longer parts of the log."""
    def register(upto):
        return {c["customer_id"]: c for c in replay_sequential(customers, [], ordered[:upto])[0]}

    ordered = sorted(requests, key=lambda r: (r["requested_at"], r["request_id"]))
    versions = {c["customer_id"]: [[c["name"], c["email"], c["created_at"], None]] for c in customers}
    now = register(0)
    for upto, request in enumerate(ordered, 1):
        before, now = now, register(upto)
        at = request["requested_at"]
        for cid in before.keys() - now.keys():
            versions[cid][-1][3] = at
        for cid in now.keys() - before.keys():
            versions[cid] = [[now[cid]["name"], now[cid]["email"], at, None]]
        for cid in now.keys() & before.keys():
            if now[cid]["email"] != before[cid]["email"]:
                versions[cid][-1][3] = at
                versions[cid].append([now[cid]["name"], now[cid]["email"], at, None])
    return sorted(((cid, k, *v) for cid, held in versions.items() for k, v in enumerate(held, 1)), key=str)
