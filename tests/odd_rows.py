"""Synthetic raw rows, each covering one rule or boundary condition."""

from datetime import UTC, date, datetime, timedelta


def _make_order(
    order_id,
    customer="c1",
    status="delivered",
    bought="2024-09-01",
    days=8,
    **timestamp_overrides,
):
    purchase_date = date.fromisoformat(bought)
    default_timestamps = {
        "purchase": f"{purchase_date} 10:59:00",
        "approved": f"{purchase_date} 11:01:00",
        "shipped": f"{purchase_date + timedelta(days=1)}",
        "delivered": f"{purchase_date + timedelta(days=days)} 12:00:00",
        "promised": f"{purchase_date + timedelta(days=9)}",
    }
    return (
        order_id,
        customer,
        status,
        *(default_timestamps | timestamp_overrides).values(),
    )


def _make_order_item(
    order_id,
    item_number,
    product_id="p1",
    seller_id="s1",
    limit="9/5/2024 7:05",
    price=10.0,
    freight=1.0,
):
    return (order_id, item_number, product_id, seller_id, limit, price, freight)


def to_epoch_seconds(*datetime_parts: int) -> int:
    """Convert a UTC year, month, day and optional time components to epoch seconds."""
    return int(datetime(*datetime_parts, tzinfo=UTC).timestamp())


RETAIL = {
    "orders": [
        *(
            _make_order(f"o{n}", bought=f"2024-0{8 + n % 2}-01", days=5 + n)
            for n in range(1, 7)
        ),
        _make_order("o1", customer="c0", bought="2024-01-01"),
        *[_make_order("copied", "c2", " Canceled ", "2023-09-30", days=5)] * 3,
        _make_order("tied", "c3", bought="2023-09-29"),
        _make_order("tied", "c4", bought="2023-09-29"),
        _make_order("stranger", "unknown customer", days=4),
        _make_order("shadowed"),
        _make_order("shadowed", purchase="pending"),
        _make_order("impossible", approved="2024-02-30 10:00:00"),
        _make_order("year zero", approved="0000-01-01"),
        _make_order("early", days=-3),
        _make_order("overtaken", days=13, shipped="2024-09-20"),
        _make_order("foreseen", approved="2024-09-01"),
        _make_order("backdated", days=12, promised="2024-08-01"),
        _make_order("slow", days=200),
        _make_order("unfinished", delivered=None),
        _make_order(" "),
        (None,) * 8,
    ],
    "order_items": [
        *(_make_order_item(f"o{n}", "1") for n in range(1, 7)),
        _make_order_item("o1", "2", price=0.125, freight=None),
        _make_order_item("o1", "02", "p2", "s2", price=None),
        _make_order_item("o2", "1", limit="tbd", price=-4.0),
        _make_order_item("o3", "1", price=99.0),
        _make_order_item(
            "o3", "99999999999999999999999", "unknown product", "unknown seller"
        ),
        _make_order_item("copied", "1", "p3", freight=640.0),
        _make_order_item("stranger", "1", "p4"),
        _make_order_item("slow", "1", "p5"),
        *(
            _make_order_item("o4", item_number)
            for item_number in ("0", "00", "x", "-1", " 3", "3\n", "", None)
        ),
        _make_order_item("o5", "2", limit=None),
    ],
    "payments": [
        *((f"o{n}", 1, " Credit Card ", 3, 10.0 * n) for n in range(1, 6)),
        ("o1", 1, "card", 1, 10.0),
        ("o1", 2, "GIFT_CARD", 1, 12.125),
        ("o2", 2, None, 1, 20.0),
        ("o2", 3, "store wallet", 0, 20.0),
        ("o3", 2, "unknown", 1, 1e30),
        ("o4", 2, "boleto", 1, 9000.0),
        ("o4", 3, "boleto", 1, 0.004),
        ("copied", 1, "bank slip", None, 30.0),
        ("copied", 2, "debit card", 2, 30.0),
        ("no such order", 1, "", 1, 25.0),
        (None, 1, "card", 1, 25.0),
        ("o5", None, "card", 1, 25.0),
    ],
    "reviews": [
        (
            "r1",
            "o1",
            5,
            " N/A ",
            'two\nlines, "quoted" 👍',
            "2024-09-10",
            "2024-09-09 23:00:00",
        ),
        ("r2", "o1", 5, "none", " ", "2024-09-10", "soon"),
        ("r3", "o1", 1, None, None, "2024-09-10", "2024-09-12"),
        ("r3", "o2", 2, None, None, "2024-09-10", None),
        ("r4", "o2", 3, "b", None, "2024-09-10", None),
        ("r4", "o2", 3, " a", None, "2024-09-10", None),
        ("r4", "o2", 3, None, "untitled", "2024-09-10", None),
        ("r5", "slow", 4, None, None, "2024-09-10", "2024-09-10"),
        ("r6", "o3", 2**40, None, None, "2024-09-10", None),
        ("r7", "o3", 4, None, None, "10/09/2024", None),
        (None, "o3", 4, None, None, "2024-09-10", None),
    ],
    "products": [
        ("p1", " Móveis ", 40.0, 100.0, 2.5, 500.0, 10.0, 20.0, 30.0),
        ("p1", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("p2", "móveis", None, None, None, None, 0.5, None, 0.0),
        ("p3", "untranslated", 41.0, None, 1.0, 72000.0, None, 340.0, -5.0),
        ("p4", None, None, None, None, 0.0, 1.125, 1.0, 1.0),
        ("p5", " ", 1.0, 1.0, 1.0, 10.0, 200.0, 200.0, 200.0),
        (None, "móveis", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ],
    "category_translation": [
        ("MÓVEIS", " Furniture"),
        ("móveis", "interior"),
        ("untranslated", None),
        (None, "nothing"),
    ],
    "customers": [
        ("c1", "u1", 900, " SÃO  Paulo ", "sp "),
        ("c1", "u1", 1000, "later in number, first in text", "sp"),
        ("c2", "u2", None, None, None),
        ("c3", "", 1, " ", "xyz"),
        ("", "u5", 1, "a", "b"),
        ("c6", None, 1, "a", "b"),
    ],
    "sellers": [
        (" s1 ", 1000, " Belo \t Horizonte ", "mg"),
        ("s1", 2000, "elsewhere", "mg"),
        ("s2", 12345678, "AÇU", "rn"),
        ("s3", 12345, "same prefix", "rn"),
        ("s4", 55555, "takes the prefix, then fails", "zz"),
        ("s5", 55555, "valid but too late", "sp"),
        ("s6", 999, "low prefix", "sp"),
        ("s7", None, "no prefix", "sp"),
    ],
    "geolocation": [
        *[(123, -10.0, -50.0, "copies", "sp")] * 5,
        (123, -10.0, -50.0, " São João ", "sp"),
        (123, -10.00000001, -51.0, "São João", "SP"),
        (123, -10.000000011, -51.0, "São João", "SP"),
        (1234567, 5.000000004, -74.0, "b", "rj"),
        (12345, -34.0, -34.0, "São", "rj"),
        (777, 5.00000001, -50.0, "outside", "sp"),
        (778, 1e300, -50.0, "far outside", "sp"),
        (779, -10.0, -50.0, " ", "sp"),
        (None, -10.0, -50.0, "a", "sp"),
    ],
}

RATINGS = {
    "ratings": [
        *(
            (
                user_id,
                1,
                0.5 + user_id % 10 / 2,
                to_epoch_seconds(2024, 1, 1) + user_id * 300_000,
            )
            for user_id in range(1, 61)
        ),
        *(
            (1, 2, 3.0, to_epoch_seconds(2024, *month_day))
            for month_day in ((8, 30), (8, 31), (7, 1), (7, 2))
        ),
        (1, 3, 2.96, to_epoch_seconds(2018, 12, 31, 23, 59, 59)),
        (1, 4, 4.25, to_epoch_seconds(2019, 1, 1)),
        *(
            (1, movie_id, 1.15, to_epoch_seconds(2023, 10, 1))
            for movie_id in (5, 6, 7, 8, 999)
        ),
        *[(2, 2, 4.0, 1)] * 3,
        (2, 2, 4.5, 1),
        (2, 2, None, 1),
        (70, 2, 10.0, 5),
        (70, 2, 4.0, 5),
        (-3, 2, 5.0, to_epoch_seconds(2024, 9, 30, 23, 59, 59)),
        (71, 2, 5.0, to_epoch_seconds(2023, 9, 30)),
        (72, 2, 5.0, to_epoch_seconds(2024, 10, 1)),
        (72, 2, 5.0, 2**63 - 1),
        (72, 2, 5.0, 0),
        (72, 2, 0.49, 9),
        (72, 2, 1e300, 10),
        (0, 2, 3.0, 9),
        (72, 0, 3.0, 9),
        *[(None, None, None, None)] * 2,
    ],
    "tags": [
        *[(1, 1, "Noir", to_epoch_seconds(2024, 7, 2))] * 2,
        (1, 1, "\tnoir\xa0", to_epoch_seconds(2024, 7, 2)),
        (1, 2, "noir", to_epoch_seconds(2023, 10, 1)),
        *((1, 1, f"tag {n}", to_epoch_seconds(2023, 9, 30)) for n in range(12)),
        *(
            (2, 3, tag, None)
            for tag in ("1990S", "1990ss", "Sci-Fi", "based on a star", "É  bom!")
        ),
        (2, 999, "x" * 101, 2**62),
        (500, 12345, "boring", to_epoch_seconds(2024, 7, 1)),
        (3, 1, "dark", -5),
        *((3, 1, tag, 5) for tag in ("ab", " 👍👍 ", "", None)),
        (None, 1, "nobody", 5),
    ],
    "genome_scores": [
        *((1, tag_id, 0.8) for tag_id in range(1, 8)),
        (2, 1, 0.285),
        (2, 2, 0.3),
        (2, 3, 0.8999999999999999),
        (2, 4, 1.0),
        (2, 5, 0.0),
        (3, 1, 1.25),
        (3, 1, 0.5),
        (3, 2, None),
        (None, 1, 0.5),
    ],
    "genome_tags": [
        (1, " NOIR "),
        (2, "noir"),
        (3, "twist"),
        (3, "plots"),
        (3, None),
        (4, "é!"),
        (5, " x "),
        (8, "never scored"),
        (None, "no id"),
    ],
    "movies": [
        (1, " Repeats (1995) ", "Drama|Comedy|Drama||Drama"),
        (1, "Short (1995)", "War"),
        (2, "Series (2019– )", "drama|Sci-Fi"),
        (3, "Range (2001) (1975-1979)", "(no genres listed)"),
        (4, "Typo (2020))", None),
        (5, "(2029)", "IMAX"),
        (6, "Far Ahead (2030)", "Western"),
        (7, "Dash (1799—12)", "Horror"),
        (8, "Not At The End (1999) II", "Children"),
        (9, " ", " Crime\t"),
        (10, None, "|"),
        (None, "No Id (2000)", "Drama"),
    ],
    "links": [
        (1, None, 5.0),
        (1, 99, None),
        (1, 123, 862.5),
        (2, 12345678, 1e30),
        (5, None, -0.5),
        (None, 1, 1.0),
    ],
}
