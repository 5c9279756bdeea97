"""Defaults shared by the operators.

Values that must match the scraped site and the source systems are stated here
once, as plain text, so that operators can take them as overridable parameters.
"""

# Job board the crawler talks to; every URL builder takes it as a parameter.
DEFAULT_SITE = "https://jobboard.example"

# Path of the first results page, of the paged result fragments and of a posting.
SEARCH_PATH = "/jobs/search?"
RESULT_PAGE_PATH = "/jobs-guest/jobs/api/seeMoreJobPostings/search?"
DETAIL_PATH = "/jobs-guest/jobs/api/jobPosting/"

# Country headings that open the sections of the raw city list; dropped by exact match.
CITY_HEADINGS = ("England", "Scotland", "Wales", "Northern Ireland")

# Label for addresses whose city is not in the dictionary.
UNMATCHED_CITY = "OTHER"

# Exact decimal type of amounts.
AMOUNT_PRECISION = 38
AMOUNT_SCALE = 9

# Search validation: allowed radius and the default of every optional field.
DISTANCE_MIN = 0
DISTANCE_MAX = 100
DEFAULT_DISTANCE = 10
DEFAULT_TIME_POSTED = "ALL"
DEFAULT_REMOTE_MODE = "ALL"

# Recency filter codes (seconds since posting) used by the search job.
TIME_POSTED_CODES = {"ALL": "", "DAY": "r86400", "WEEK": "r604800", "MONTH": "r2592000"}
# Workplace filter codes used by the search job.
REMOTE_MODE_CODES = {"ALL": "", "ONSITE": "1", "HYBRID": "2", "REMOTE": "3"}
# Workplace filter codes of the exploratory notebook, which differ from the job's.
NOTEBOOK_REMOTE_MODE_CODES = {"ALL": "", "ON-SITE": "1", "REMOTE": "2", "HYBRID": "3"}

# Results per page of the paged endpoint.
PAGE_SIZE = 10

# Fetch policy: attempts including the first, base backoff in seconds, timeout.
MAX_ATTEMPTS = 3
BACKOFF_SECONDS = 0.5
TIMEOUT_SECONDS = 15.0
# Statuses that are retried without recording an error.
RETRY_STATUSES = (429, 500, 502, 503, 504)

# User-agent filter: minimum length and device words that mark a mobile agent.
MIN_AGENT_LENGTH = 60
MOBILE_WORDS = ("mobile", "android", "iphone", "ipad")

# Message of the empty-search report, word for word as the scraper prints it.
EMPTY_SEARCH_MESSAGE = (
    'No offers were found (0 resultados) fortitle="{title}", location="{location}", '
    "distance={distance}, time posted={time_code}, remote mode={remote_code}. URL: {url}"
)

# Descriptions of the mart columns, stored as column comments.
MART_COLUMN_COMMENTS = {
    "city": "City name",
    "sum": "Amount of money spent",
}

# The saved search whose single fields one-off searches override.
SAVED_SEARCH = {
    "title": "Data Engineer",
    "location": "Paris",
    "distance": 10,
    "time_posted": "WEEK",
    "remote_mode": "ALL",
}

# Class tokens of the elements that hold a detail page's fields.
DETAIL_CLASSES = {
    "title": "top-card-layout__title",
    "company": "topcard__org-name-link",
    "description": "description__text",
}
