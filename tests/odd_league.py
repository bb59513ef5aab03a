"""Generate synthetic league data covering the data quality issues the inputs can have.

Keys and values have low cardinality, so duplicates, ties and boundary values are common.
Malformed pages, files and log lines are intentionally corrupted for the tests.
"""

import random
from decimal import Decimal

from helpside.schemas import (
    DEFENDER_FILE_FIELDS,
    PAGE_SCHEMA,
    PAGE_FIELDS,
    ROSTER_FILE_FIELDS,
)
from tests.building import (
    at,
    batch,
    capture,
    render_csv,
    render_defender_page,
    entry,
    make_roster_row,
    log_line,
    make_matchup_row,
    make_raw_file_row,
    render_roster_page,
)

SEASONS = ("2008-09", "2009-10", "2011-12")
NAMES = (
    "Al O'Dea",
    'Bo "Jet" Ray',
    "Cy Vale, Jr.",
    "Zoë Ünal",
    "Юрий Дар",
    " Edge Space ",
    "back\\slash",
    "#1 <Fan> & Co",
    "a = b : c",
    "\N{MATHEMATICAL BOLD CAPITAL A}mir",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}mir",
    "al o'dea",
    *[f"Player {i}" for i in range(24)],
)
_CLOCK_STRINGS = (
    "1:34",
    "12:05",
    "0:00",
    " 1:34 ",
    "1 : 34",
    "1:34:00",
    "1.34",
    "1:",
    "DNP",
    "",
)
_HTML_MUTATIONS = (
    ("<td>", '<td class="c">\n <span>'),
    ("</td>", "&nbsp;</TD>"),
    ("<td>0</td>", "<td>-</td>"),
    ("<td>1</td>", "<td>1.5</td>"),
    ("<td>2</td>", ""),
    ("Player ", "Player<br> <b>"),
    ("ë", "&#235;"),
    ("<table>", '<TABLE id="t">'),
    ("<th>GP", "<th>PTS"),
    ("<th>MATCHUP<", "<th>NAME<"),
    ('1/">', '1">'),
    ("<a href=", "<a data-href="),
    ("</table>", "</table><table><tr><td>second</td></tr></table>"),
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    gen = _RandomDataGenerator(seed)
    return {
        "raw_roster": gen.repeating(
            [row for season in SEASONS for row in gen.roster(season)]
        ),
        "raw_matchups": gen.repeating(gen.stored_rows()),
        "matchup_batches": gen.repeating(
            [gen.batch(batch_id) for batch_id in range(90)]
        ),
        "captures": [gen.capture(capture_id) for capture_id in range(260)],
        "csv_files": gen.raw_files(),
        "scrape_runs": [gen.run(run_id) for run_id in (1, 2, 3, 9)],
        "scrape_logs": gen.repeating(
            [gen.log_line(line_no) for line_no in range(1, 400)]
        ),
    }


class _RandomDataGenerator(random.Random):
    def repeating(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))

    def sometimes_null(self, value, null_rate: float = 0.04):
        return None if self.random() < null_rate else value

    def roster(self, season: str) -> list[dict]:
        slugs = self.sample(range(len(NAMES)), len(NAMES) - 2)
        return [
            make_roster_row(
                self.sometimes_null(NAMES[slug]),
                slug if self.random() < 0.9 else self.randrange(len(NAMES)),
                self.sometimes_null(self.choice((70, 75, 76, 78, 79, 81, 82))),
                team=self.sometimes_null(self.choice(("AAA", "BBB", "C,C"))),
                age=self.sometimes_null(self.choice((21, 30))),
                weight=self.sometimes_null(self.choice((180, 240))),
                season=season,
                division_id=slug % 2,
            )
            for slug in slugs + slugs[:2]
        ]

    def entry(self) -> dict:
        count_columns = [
            name for name, dtype in PAGE_SCHEMA.items() if dtype == "bigint"
        ]
        return entry(
            self.sometimes_null(
                self.choice((*NAMES, "Al O'Dae", "Player 1x", "ZOE  UNAL"))
            ),
            self.sometimes_null(self.choice((0.0, 0.1, 2.5, 10.0, 20.0))),
            matchup_min=self.sometimes_null(self.choice(_CLOCK_STRINGS)),
            **{name: self.sometimes_null(self.randrange(4)) for name in count_columns},
        )

    def entries(self, *sizes: int) -> list[dict]:
        return [self.entry() for _ in range(self.choice(sizes))]

    def file(self, season: str, slug: int, entries: list[dict]) -> list[dict]:
        base_row = make_matchup_row(
            None, NAMES[slug], season=season, defender_slug=slug
        )
        return [
            {
                **base_row,
                **matchup,
                "defense_player": self.sometimes_null(NAMES[slug], 0.02),
                "saved_at": at(self.choice((0, 3600))),
            }
            for matchup in entries
        ]

    def stored_rows(self) -> list[dict]:
        rows = []
        for season in SEASONS:
            shared_entries = [
                {**self.entry(), "poss": Decimal("50.0")} for _ in range(2)
            ]
            for slug in self.sample(range(len(NAMES)), len(NAMES) - 8):
                entries = self.entries(1, 8, 49, 50, 70)
                rows += self.file(
                    season, slug, shared_entries if self.random() < 0.3 else entries
                )
        return rows

    def batch(self, batch_id: int) -> dict:
        slug = self.randrange(8)
        saved_seconds = self.choice((0, 3600, 3601, 7200, 86_399, 86_400))
        entries = _RandomDataGenerator(self.randrange(4)).entries(0, 2, 5, 30)
        return batch(
            batch_id,
            slug,
            saved_seconds,
            self.sample(entries, len(entries)) if self.random() < 0.9 else [],
            season=self.choice(SEASONS[1:]),
            defense_player=self.sometimes_null(NAMES[slug]),
            arrived_at=at(saved_seconds + self.choice((0.25, 3600, 3600.001, 900_000))),
        )

    def capture(self, capture_id: int) -> dict:
        season = self.choice(SEASONS[:2])
        slug = self.sometimes_null(self.randrange(10), 0.15)
        if slug is None:
            html = render_roster_page(*self.roster(season)[: self.choice((0, 30, 40))])
        else:
            fields = self.sample(PAGE_FIELDS, self.choice((16, 18, 18)))
            html = render_defender_page(*self.entries(0, 1, 4, 12), fields=fields)
        for mutation in self.sample(_HTML_MUTATIONS, 2):
            html = html.replace(*mutation)
        return capture(
            capture_id,
            slug,
            self.choice(
                (html, html, html, None, "<p>The table is on its way</p><tablet>")
            ),
            run_id=self.randint(1, 4),
            division_id=self.randrange(3),
            season=season,
            attempt=self.choice((1, 1, 2, 10, 11)),
            fetched_at=at(self.randrange(40) * 30 + self.choice((0, 0, 0.001))),
        )

    def raw_files(self) -> list[dict]:
        files = []
        for season in SEASONS[:2]:
            contents = {"list.csv": self.csv(ROSTER_FILE_FIELDS, self.roster(season))}
            for slug in range(20):
                fields = DEFENDER_FILE_FIELDS[: self.choice((19, 20, 20, 20, 20))]
                rows = self.file(season, slug, self.entries(0, 30))
                contents[f"{slug}.csv"] = self.csv(fields, rows)
            contents |= {
                "21.csv": "\N{BYTE ORDER MARK}\r\n",
                "22.csv": "",
                "notes.txt": 'a "b',
            }
            contents |= {
                "LIST.csv": contents["list.csv"],
                "3.csv.bak": contents["3.csv"],
            }
            files += [
                make_raw_file_row(f"d1/raw_data/{season}/{name}", contents[name])
                for name in contents
            ]
            files.append(
                make_raw_file_row(
                    f"d2/raw_data/{season}/list.csv", contents["list.csv"]
                )
            )
        return files

    def csv(self, fields, rows: list[dict]) -> str:
        text = render_csv(
            self.sample(fields, len(fields)), rows, self.choice(("\n", "\r\n", "\n\n"))
        )
        text = text.replace(
            ",3,", self.choice((",tbd,", ", 3 ,", ",6-7,", ",3,,", ",1e2,")), 2
        )
        return (
            self.choice(("", "\N{BYTE ORDER MARK}", "\n"))
            + text
            + self.choice(("", "cut,1"))
        )

    def run(self, run_id: int) -> dict:
        run_metadata = {"from_scratch": run_id % 2 == 0, "started_at": at(0)}
        return {
            "run_id": run_id,
            "division_id": 1,
            "season": SEASONS[0],
            **run_metadata,
        }

    def log_line(self, line_no: int) -> dict:
        slug = self.randrange(10)
        name = NAMES[slug]
        messages = (
            f"Bio = ({self.randrange(80)}, 6)",
            f"SUCCESS : {name} = (12, 20) = {slug}.csv",
            f"SUCCESS : {name} = (3, 20) = {slug}.csv",
            f"SUCCESS : {name} = (7, 20)",
            f"SUCCESS : {name} - {slug}.csv already exists",
            f"{name} = no answer : limit = 5 s",
            f"Unable to parse {name}",
            "Trying again...",
            "",
        )
        seconds = self.randrange(40) * 30 + self.choice((0, 0, 0.001))
        level = self.choice(("INFO", "INFO", "ERROR", "WARN"))
        row = log_line(
            line_no, seconds, self.choice(messages), level, run_id=self.randint(1, 4)
        )
        text = row["log_line"]
        malformed_lines = (
            text[: self.randrange(len(text))],
            text.replace("11-01", "02-30"),
        )
        return {**row, "log_line": self.choice((*malformed_lines, *[text] * 12))}
