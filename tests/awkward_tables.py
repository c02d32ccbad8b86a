"""Small test tables generated from edge-case values. All data, corruption included, is synthetic."""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from jobtide import schemas

TITLES = [
    *(
        None,
        "",
        " \t\xa0",
        "\x1c",
        "NA",
        'say "hi", ok',
        "back\\slash\\",
        "line\nbreak",
    ),
    *(
        "data analyst",
        "DATA ANALYST ",
        "Data Analyst",
        "d'arc BI/etl 3rd",
        "Head of BI",
    ),
    *(
        "International Analyst",
        "Graduate Engineer",
        "Sr. scientist (remote)",
        "senior\nengineer",
    ),
    *(
        "anailísí sonraí",
        "データ 🚀 intern",
        "Ａ wide",
        "Senior\rEngineer",
        "VP, hybrid",
    ),
]
COMPANIES = [
    *(
        None,
        "",
        " ",
        "NA",
        "---",
        "Ltd",
        "Not specified",
        "Not Specified",
        "acme",
        "Acme",
    ),
    *(
        "Acme Ltd.",
        "O'Neill & Co",
        "Éire Bank",
        "Harbour Foods",
        "Harbour Food",
        "Harbor Food plc",
    ),
    *("Harbor Good", "🚀", "￮"),
]
LOCATIONS = [
    None,
    "",
    " dublin 2 ",
    "Cork or DUBLIN",
    "Waterford / Remote",
    "Hybrid",
    "Galway",
]
SALARIES = [
    *(
        None,
        "",
        "nan",
        "Not specified",
        "Not specified",
        " Not specified ",
        "$50",
        "£40k",
    ),
    *(
        "Competitive package",
        "€45-55k",
        "45k-55k",
        "€52.5K DOE",
        "€30,000 + 10% bonus",
        "9999",
    ),
    *("€400 per day", "1,000,000 or 1,000,001", "\xa060000.50\n"),
]
SUMMARIES = [
    *(
        None,
        "",
        "",
        "T-SQL, python; PYTHON",
        "MySQL, PySpark, excellent",
        "sql_x é𠀀sql sql2",
    ),
    *(
        "Power BI\nscikit-learn",
        "C++ and .NET, not ASP.NET",
        "SQL Server. Fully REMOTE",
    ),
    *('"quoted", hybrid', "windows\r\nline", '"', '""', "# not a comment", " aws "),
]
POSTED = [
    *(None, "", "Today", " YESTERDAY\n", "1 day ago", "30+ days ago", "2 weeks ago"),
    *("1000 days ago", "2025-02-30", "2025-1-2", "2026-06-01", "Updated3 days ago"),
]
URLS = [
    None,
    "",
    "#",
    "/v/1",
    "/v/1",
    *(f"https://jobs.example/{n}" for n in range(200)),
]
SKILL_LISTS = [
    *(
        None,
        "",
        " , ",
        "sql",
        "sql, sql",
        "python,sql",
        "python, sql, excel",
        "sql, , aws ",
    ),
    *("SQL, aws", "power bi, excel", "python, aws, spark", "cobol", "\tgcp, dbt"),
]
JOB_TYPES = [
    None,
    "",
    "All",
    "Data Analyst",
    "Data Analyst",
    *["Internship / Graduate"] * 3,
]
LEVELS = [None, "All", "Senior", "Junior / Entry", "Mid-Level", "Mid-Level"]
# Covers a year boundary, gaps of exactly 21 and 22 days, and the hour skipped by Irish DST.
TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 11, 30, 23, 59, 59),
    datetime(2024, 12, 30, 6, 0),
    datetime(2025, 1, 2, 6, 0),
    datetime(2025, 1, 6, 6, 0),
    datetime(2025, 1, 27, 6, 0),
    datetime(2025, 2, 18, 6, 0),
    datetime(2025, 3, 30, 1, 30),
]
MARKUP = [
    *(
        '<div class="base-card x">',
        "<DIV CLASS=job-list>",
        "<div class='a vacancy'>",
        "<div>",
    ),
    *(
        '<li class="result-card">',
        '<div class="Job">',
        '<div class="job"/>',
        "<p class=company>",
    ),
    *(
        "<h2>",
        "<h3>",
        '<h3 class="base-search-card__title">',
        "<h4>",
        "<b>",
        "<br>",
        "<a name=x>",
    ),
    *(
        '<span class="title">',
        "<span class=location>",
        '<span class="salary">',
        "<time>",
    ),
    *('<span class="employer date" datetime="d">', '<time datetime="">', "<a href>"),
    *(
        '<a href="/v?a=1&amp;b=>">',
        "<a class=job-title href=//x/>",
        '<img class="job" src="x">',
    ),
    *(
        "</div>",
        "</div>",
        "</h2>",
        "</H3 >",
        "</h4>",
        "</span>",
        "</a>",
        "</li>",
        "</i>",
    ),
    *(
        "<h3>Analyst</h3><h4>Acme</h4>",
        "<h2>Intern</h2>",
        "<h3> analyst </h3>",
        "<!DOCTYPE html>",
    ),
    *(
        '<!-- <div class="job"><h2>no</h2></div> -->',
        '<script>x("<h2>no</h2>")</script>',
    ),
    *(
        "<STYLE>h2 > a {}</STYLE>",
        " Data ",
        "A &amp; B",
        "&nbsp;",
        "1 < 2",
        "\n",
        "€5k",
    ),
]


def generate_tables(seed=1):
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = Random(seed)
    return {
        "job_history": _random_history(rng),
        "raw_listings": _random_raw_listings(rng),
        "listing_pages": _random_pages(rng),
        "snapshot_lines": _random_snapshot_lines(rng),
        "search_terms": [
            {"term_idx": index, "search_term": term}
            for index, term in [
                (-3, " a+b*c~d/e "),
                (0, "sonraí 🚀"),
                (2**50, ""),
                (9, ""),
            ]
        ],
        "scrape_runs": [
            {"run_id": run_id, "started_at": TIMES[0], "finished_at": finished_at}
            for run_id, finished_at in [
                *((1, TIMES[-1]), (2, TIMES[2] + timedelta(seconds=5)), (3, TIMES[2])),
                *((4, None), (70, TIMES[-1] + timedelta(seconds=9)), (71, None)),
            ]
        ],
        "keyword_rules": [
            {
                "rule_id": 50 - index,
                "rule_set": rule_set,
                "keyword": word,
                "label": f"L{index}",
            }
            for index, (rule_set, word) in enumerate(
                [
                    ("a", word)
                    for word in (
                        "analyst",
                        "ANALYST",
                        "(remote)",
                        ".",
                        "%",
                        "a_",
                        " bi",
                    )
                ]
                + [("b", word) for word in ("SONRAÍ", "🚀", "\\", '"', "\n")]
                + [("unused", ""), ("unused", "?")]
            )
        ],
        "skill_terms": [
            {"phrase_id": index, "phrase": phrase, "skill": skill}
            for index, (phrase, skill) in enumerate(
                [
                    (phrase, "SQL")
                    for phrase in ("sql", "SQL", "SQL Server", "t-sql", "")
                ]
                + [
                    ("C++", "c++"),
                    ("c", "c"),
                    ("+", "plus"),
                    (".NET", "c#"),
                    ("net", "net"),
                ]
                + [
                    ("PySpark", "spark"),
                    ("pyspark", "python"),
                    (" aws", "aws"),
                    ("\\E", "odd"),
                ]
            )
        ],
    }


def _random_advert(rng):
    return {
        "title": rng.choice(TITLES),
        "company": rng.choice(COMPANIES),
        "location": rng.choice(LOCATIONS),
        "salary": rng.choice(SALARIES),
        "summary": rng.choice(SUMMARIES),
        "posted": rng.choice(POSTED),
        "url": (url := rng.choice(URLS)) and url + rng.choice(["", "?pos=1", "#top?x"]),
        "source": rng.choice(["Board", "Board", "Network", "All"]),
        "search_term": rng.choice(["data", "Data", ""]),
        "scraped_at": rng.choice(TIMES),
    }


def _random_stored_listing(rng):
    row = _random_advert(rng) | {
        "job_type": rng.choice(JOB_TYPES),
        "seniority": rng.choice(LEVELS),
        "skills_mentioned": rng.choice(SKILL_LISTS),
        "salary_clean": rng.choice(SALARIES),
    }
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _random_history(rng):
    ids = rng.sample(range(-50, 5000), 600)
    return [
        {"id": id_, "run_id": rng.randint(1, 5)} | _random_stored_listing(rng)
        for id_ in ids
    ]


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_raw_listings(rng):
    keys = [
        (run_id, seq)
        for run_id in (5, 6, 8)
        for seq in rng.sample(range(-99, 999), 200)
    ]
    rows = [
        {"run_id": run_id, "ingest_seq": seq} | _random_advert(rng)
        for run_id, seq in keys
    ]
    null_title_row = (
        {"run_id": 7, "ingest_seq": 2**62} | _random_advert(rng) | {"title": None}
    )
    return _with_duplicates(rng, [*rows, null_title_row])


def _random_pages(rng):
    def random_html():
        markup = "".join(rng.choices(MARKUP, k=80))
        return rng.choice([None, "", "<p>No results</p>", *[markup] * 12])

    pages = [
        {
            "run_id": run_id,
            "term_idx": term_idx,
            "search_term": f"term {term_idx}",
            "source": source,
            "page_no": page_no,
            "status": (
                503 if run_id == 11 else rng.choice([None, 400, 599, 999, *[200] * 9])
            ),
            "html": random_html(),
            "fetched_at": TIMES[-1]
            + timedelta(days=run_id - 5, minutes=rng.randrange(90)),
        }
        for run_id in (5, 9, 10, 11)
        for term_idx in (-3, 0, 7, 2**50)
        for source in ("Board", "Network", "Campus Feed")
        for page_no in rng.sample([1, 2, 3, 5, 2**30], rng.randint(0, 5))
    ]
    return _with_duplicates(rng, pages)


def _random_snapshot_lines(rng):
    def random_csv_record():
        row = _random_stored_listing(rng)
        invalid_timestamps = [
            "2025-02-30 06:00:00",
            "2025-01-06",
            "2025-01-06 24:00:00",
            "soon",
        ]
        row["scraped_at"] = rng.choice([*[row["scraped_at"]] * 12, *invalid_timestamps])
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row.values())
        record = buffer.getvalue().removesuffix("\r\n")
        header = ",".join(schemas.LISTING.names)
        malformed = [
            None,
            "",
            header,
            record[:40],
            f"{record},",
            f'"{record}',
            f'x"{record}',
        ]
        return rng.choice([*[record] * 14, *malformed])

    names = [
        "jobs_20250106_0600.csv",
        "jobs_20250113_0600.csv",
        "jobs_20250120_0600.csv.tmp",
    ]
    return [
        {
            "line_id": index * 3,
            "file_name": rng.choice([*names, "a.csv"]),
            "csv_text": random_csv_record(),
        }
        for index in range(300)
    ]
