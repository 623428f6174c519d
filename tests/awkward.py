"""Small, seeded test data for all input tables, covering the edge cases their schemas allow.

All names, addresses, resumes and API responses are synthetic.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from hireloom.conventions import SKILL_CATEGORIES, STAGES
from hireloom.sources import schemas

EDGE_CASE_DEPARTMENTS = [
    "Sales",
    "sales",
    "Sales ",
    "Legal, Risk",
    'R&D "West"',
    "#Ops",
    "Two\nlines",
    "",
]
LOCATIONS = ["Oslo", " oslo", "Zürich, CH", "", "😀", "￿"]
SOURCES = ["Agency", "agency", "Web\\site", "CR\rLF\r\n"]
NAMES = [
    "Ada Byron",
    "BYRON, Ada",
    "Adá Byron",
    " pad ",
    "",
    'A "B" \\',
    "x\r\ny",
    "\\N",
    "null",
]
EMAILS = [
    "",
    "none",
    "@",
    *(f"p{n}@mail.example" for n in range(25)),
    " P1@MAIL.example ",
]
PHONES = [None, None, "n/a", "", "٣٤٥", *(f"+1 ({n}) 5" for n in range(60)), "1-7-5"]
SKILLS = [
    "SQL",
    " sql",
    "Go",
    "C",
    "Python ",
    "\tC",
    "",
    "Ünï",
    "a b",
    "department=sales",
]
LANGUAGES = ["Go", "go", "C", "C ", "Python", "SQL", "Ünï", ""]
LOGINS = [
    "ada",
    "Ada",
    "ADA",
    "bo-b",
    "cy",
    "di",
    "ed",
    "flo",
    "gus",
    "hal",
    "ivy",
    "jo",
]
TIMES = [
    None,
    "",
    "unknown",
    "2026-02-30T00:00:00Z",
    "2026-6-1",
    " 2026-06-01",
    "2031-01-01",
    *(
        f"{date(2026, 6, 27) - timedelta(age)}T08:00:00Z"
        for age in (30, 31, 90, 91, 365, 366)
    ),
]
KEYWORDS = [
    *(
        "c",
        "c++",
        "c#",
        ".net",
        "sql",
        "ansi-sql",
        "sql server",
        "sql server agent",
        "r",
        "a a",
    ),
    *(
        "é",
        "日本語",
        "p&l",
        "(x)",
        "a.b",
        "\\d",
        "$1",
        "go",
        "😀",
        "it's",
        "k8s",
        " pad",
        "e\\q",
    ),
]
FILLERS = [
    " ",
    " ",
    " ",
    "\n",
    "\r\n",
    "_",
    "-",
    "",
    "s",
    "é",
    "́",
    "²",
    "٣",
    " ",
    "𝒳",
    "+",
]
FIRST_LINES = [
    *("Ada Byron", "　\n Bo Bee\t ", "x" * 59, "😀" * 59, "x" * 60, "Flat 12345"),
    *(
        "Flat １２３４５",
        "1234 5",
        "WWW Smith",
        "www.smith",
        "﻿Cy",
        "Di\rEd",
        "a b",
        "",
    ),
]


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = Random(seed)
        self.pick = self.random.choice

    def all(self):
        return {
            schemas.CANDIDATES: self.candidates(),
            schemas.STAGE_TRANSITIONS: self.transitions(),
            schemas.APPLICATIONS: self.redelivered(self.applications()),
            schemas.GITHUB_PROFILES: self.profiles(),
            schemas.GITHUB_REPOS: self.repos(),
            schemas.GITHUB_LANGUAGES: self.languages(),
            schemas.PROFILE_PAYLOADS: self.responses(50, self.profile_body, dict),
            schemas.REPO_PAGES: self.responses(
                70,
                self.page_body,
                lambda: {"page": self.pick([0, 1, 1, 1, 2, 2, 3, 4])},
            ),
            schemas.LANGUAGE_PAYLOADS: self.responses(
                250, self.languages_body, lambda: {"repo_name": self.repo_name()}
            ),
            schemas.RESUMES: self.resumes(),
            schemas.RESUME_FILES: self.resume_files(),
            schemas.SKILL_TAXONOMY: self.taxonomy(),
        }

    def some(self, values, max_count):
        return self.random.choices(values, k=self.random.randint(0, max_count))

    def maybe(self, value, probability=0.85):
        return value if self.random.random() < probability else None

    def day(self):
        return date(2026, 7, 5) - timedelta(
            self.random.randrange(self.pick([20, 70, 300]))
        )

    def moment(self):
        return datetime(2026, 3, 8, self.pick([1, 2, 2, 23]), self.pick([0, 59]))

    def redelivered(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def applicant(self):
        return {
            "name": self.pick(NAMES),
            "email": self.pick(EMAILS),
            "phone": self.maybe(self.pick(PHONES), 0.3),
            "department": self.pick(EDGE_CASE_DEPARTMENTS + ["Sales"] * 12),
            "role": self.pick(["Lead", "lead"]),
            "location": self.pick(LOCATIONS),
            "source": self.pick(SOURCES),
            "experience_years": self.maybe(self.pick([-1, 4, 5, 60])),
            "quality_score": self.maybe(
                self.pick([-5, 39, 59, 60, 79, 80, 95, 2**31 - 1])
            ),
        }

    def candidates(self):
        return [
            {
                "id": candidate_id,
                **self.applicant(),
                "skills": self.maybe(self.pick([", ", ","]).join(self.some(SKILLS, 6))),
                "current_stage": self.pick([*STAGES, "Hired", "hired", "Hired ", ""]),
                "applied_date": self.day(),
                "last_stage_date": self.day(),
                "time_in_pipeline_days": self.maybe(
                    self.pick([-9, -1, 0, 3, 14, 2**31 - 1])
                ),
            }
            for candidate_id in [-(2**62), 2**62, *range(-3, 220)]
        ]

    def transitions(self):
        rows = []
        for row_id in range(-5, 900):
            stage_order = self.pick([-2, -1, 7, 9, *range(7), *range(7), *range(7)])
            entered_date = self.day()
            delay = timedelta(self.pick([-1, 0, 7, 8]))
            rows.append(
                {
                    "id": row_id,
                    "candidate_id": self.pick(
                        [0, *self.random.sample(range(-3, 240), 2)]
                    ),
                    "stage_name": self.pick(
                        [STAGES[stage_order % 7]] * 8 + ["applied ", "", "a,b"]
                    ),
                    "stage_order": stage_order,
                    "entered_date": entered_date,
                    "recorded_at": datetime.combine(
                        entered_date + delay, datetime.max.time()
                    ),
                }
            )
        return rows

    def applications(self):
        return [
            {
                "submission_id": submission_id,
                "id": self.maybe(self.pick([2**62, *range(190, 260)]), 0.95),
                **{
                    name: self.maybe(value, 0.97)
                    for name, value in self.applicant().items()
                },
                "skills": self.maybe(self.some([None, *SKILLS], 3)),
                "stage_dates": self.maybe(
                    [
                        self.maybe(self.day(), 0.98)
                        for _ in range(self.random.randrange(10))
                    ],
                    0.95,
                ),
                "submitted_at": self.moment(),
            }
            for submission_id in range(200)
        ]

    def count(self):
        return self.maybe(self.pick([0, 0, 1, 3, 7, 2**40]))

    def repo_name(self):
        return self.pick(["", "1", "2", "Kit", "kit", *(f"repo{n}" for n in range(12))])

    def profiles(self):
        return [
            {
                "username": login,
                "name": self.maybe(self.pick(NAMES)),
                "followers": self.count(),
                "location": self.maybe(self.pick(LOCATIONS)),
            }
            for login in [*LOGINS[1:9], *(f"dev{n}" for n in range(40))]
        ]

    def owner(self):
        return self.pick([*LOGINS, *(f"dev{n}" for n in range(5, 45))])

    def repos(self):
        return [
            {
                "id": row_id,
                "username": self.owner(),
                "repo_name": self.repo_name(),
                "stars": self.count(),
                "forks": self.count(),
                "pushed_at": self.pick(TIMES),
            }
            for row_id in range(90)
        ]

    def languages(self):
        return [
            {
                "id": row_id,
                "username": self.owner(),
                "repo_name": self.repo_name(),
                "language": self.pick(LANGUAGES),
                "bytes": self.count(),
            }
            for row_id in range(200)
        ]

    def partly(self, fields):
        """Return a copy of ``fields`` with random entries omitted or set to null."""
        included_names = (name for name in fields if self.maybe(True, 0.9))
        return {name: self.maybe(fields[name], 0.9) for name in included_names}

    def profile_body(self):
        return self.partly(
            {
                "login": self.pick(LOGINS),
                "name": self.pick(NAMES),
                "bio": '"followers": null',
                "owner": {"followers": None, "login": "nested"},
                "public_repos": 0,
                "followers": self.pick([0, 0, 0, 2**40]),
                "following": 1,
                "company": "Acme",
            }
        )

    def page_body(self):
        return [
            self.partly(
                {
                    "name": self.repo_name(),
                    "fork": self.pick([True, False, False]),
                    "description": self.pick(["", "😀" * 201, "d" * 200, "é" * 150]),
                    "stargazers_count": self.pick([0, 0, 1]),
                    "forks_count": 0,
                    "open_issues_count": 2,
                    "size": 2**40,
                    "pushed_at": self.pick(TIMES),
                }
            )
            for _ in range(self.pick([0, 3, 3, 99, 100, 100, 100, 101]))
        ]

    def languages_body(self):
        return {
            name: self.pick([0, 1, 3, 15, 1997, 2**40])
            for name in self.some(LANGUAGES, 3)
        }

    def payload(self, body):
        text = json.dumps(
            body, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )
        truncated = text[: self.random.randrange(len(text))]
        malformed = [
            None,
            None,
            "",
            truncated,
            text[:-1],
            text + "x",
            text + text,
            f"{text},{text}",
        ]
        return self.maybe(f" {text}\n", 0.7) or self.pick(
            [*malformed, text.replace('"', "'")]
        )

    def responses(self, count, make_body, make_request_fields):
        return self.redelivered(
            [
                {
                    "fetch_id": fetch_id,
                    "username": self.pick([*LOGINS, *LOGINS, f"once{fetch_id}"]),
                    **make_request_fields(),
                    "status": self.pick([200] * 6 + [None, 403, 404, 500]),
                    "payload": self.payload(make_body()),
                    "fetched_at": self.moment(),
                }
                for fetch_id in range(count)
            ]
        )

    def resume_text(self):
        words = self.some(KEYWORDS + [keyword.upper() for keyword in KEYWORDS], 25)
        link = f"code.example/{self.pick([*LOGINS, 'DEV7', 'nobody', ''])}"
        contacts = " ".join([*self.some(EMAILS, 2), *self.some([link], 1)])
        body = "".join(self.pick(FILLERS) + word for word in words)
        return f"{self.pick(FIRST_LINES)}\n{contacts}\n{body}"

    def resumes(self):
        return [
            {
                "file": f"{self.pick(['a', 'B', 'é', '😀', '￿'])} {number}.txt",
                "text": self.maybe(self.resume_text())
                or self.pick([None, "", " \n", "SQL"]),
                "error": self.maybe(self.pick(["", "scan failed"]), 0.1),
                "received_at": self.moment() - timedelta(self.pick([0, 200])),
            }
            for number in range(200)
        ]

    def file_content(self):
        content = bytearray(self.resume_text().encode())
        noise_sequences = (
            b"\xff \xc3 \xed\xa0\x80 \xef\xbf\xbd \xf0\x9f \r\x80\n \0".split(b" ")
        )
        for noise in self.some(noise_sequences, 3):
            offset = self.random.randrange(len(content) + 1)
            content[offset:offset] = noise
        return self.maybe(bytes(content), 0.9) or b""

    def resume_files(self):
        prefixes = ["", "", "_", ".", "a, ", 'q"', "é", "sub/"]
        extensions = [
            ".txt",
            ".txt",
            ".TXT",
            ".md",
            ".Md",
            ".pdf",
            ".PDF",
            ".docx",
            "",
            ".txt.bak",
        ]
        return [
            {
                "path": f"{self.pick(prefixes)}{number}{self.pick(extensions)}",
                "content": self.file_content(),
                "modified_at": self.moment(),
            }
            for number in range(120)
        ]

    def taxonomy(self):
        jobs = (
            ["default"] * 6
            + ["Default"] * 3
            + ["b"] * 4
            + ["é"] * 2
            + ["solo", "unweighted"]
        )
        return [
            {
                "skill_id": skill_id,
                "job": job,
                "category": (
                    "must_have" if job == "solo" else self.pick(SKILL_CATEGORIES)
                ),
                "skill": self.pick(
                    ["One", "Two; three", "It's", "`x`", f"Skill {skill_id}"]
                ),
                "weight": 0 if job == "unweighted" else self.pick([0, 1, 2, 3, 5]),
                "keywords": self.some(KEYWORDS, 4),
            }
            for skill_id, job in zip(
                self.random.sample(range(-20, 80), len(jobs)), jobs
            )
        ]
