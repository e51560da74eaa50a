"""Ten customers and their usage, small enough to calculate every metric by hand."""

from tests.support import customer

CUSTOMERS = [
    customer(1, "2024-01-01", "PPC", "2024-01-01"),  # converts on the day of signup
    customer(2, "2024-01-01", " ppc ", "2024-01-11", "2024-02-10"),  # cancels on day 30
    customer(3, "2024-01-05", "SEO", "2024-01-10", "2024-02-10"),  # cancels on day 31
    customer(4, "2024-01-05", "SEO"),  # active, but never converts
    customer(5, "2024-01-10", None, "2024-01-30"),  # subscriber without usage
    customer(6, "2024-01-10", "  ", None, "2024-01-20"),  # cancels without subscribing
    customer(7, "2024-02-01", "Direct", "2024-01-15"),  # subscribes before signup
    customer(
        8, "2024-02-01", "Direct", "2024-02-10", "2024-02-05"
    ),  # cancels before subscribing
    customer(9, None, "Sales", "2024-03-01"),  # no signup date
    customer(10, "2024-03-01", "Sales", "2024-03-03"),  # only null usage
]

USAGE = [
    (1, 1, 10),
    (1, 3, 5),
    (1, 3, 5),
    (2, 1, 4),
    (2, 3, -2),
    (3, 2, 7),
    (3, 3, None),
    (4, 1, 30),
    (6, 2, 0),
    (7, 1, 100),
    (8, 3, 50),
    (9, 1, 1),
    (9, 3, 1),
    (10, 2, None),
    (99, 1, 9),
    (None, 1, 3),
]
