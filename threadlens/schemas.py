"""The two record schemas of the forum dumps.

Every field is nullable.  ``created_utc`` is epoch seconds held as text;
``edited`` is text on comments and a boolean on posts, as in the dumps.
``year`` and ``month`` are the filing folder of a record, not its time.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {"string": StringType(), "boolean": BooleanType(), "bigint": LongType(), "int": IntegerType()}


def _struct(ddl: str) -> StructType:
    """Build a nullable StructType from a flat ``name type, ...`` field list."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip("`"), _TYPES[type_name], True))
    return StructType(fields)

COMMENT_DDL = (
    "id string, archived boolean, author string, author_flair_css_class string, "
    "author_flair_text string, body string, controversiality bigint, created_utc string, "
    "distinguished string, downs bigint, edited string, gilded bigint, link_id string, "
    "name string, parent_id string, retrieved_on bigint, score bigint, score_hidden boolean, "
    "subreddit string, subreddit_id string, ups bigint, year int, month int"
)

POST_DDL = (
    "id string, archived boolean, author string, author_flair_css_class string, "
    "author_flair_text string, created bigint, created_utc string, distinguished string, "
    "domain string, downs bigint, edited boolean, `from` string, from_id string, "
    "from_kind string, gilded bigint, hide_score boolean, is_self boolean, "
    "link_flair_css_class string, link_flair_text string, media string, name string, "
    "num_comments bigint, over_18 boolean, permalink string, quarantine boolean, "
    "retrieved_on bigint, saved boolean, score bigint, secure_media string, selftext string, "
    "stickied boolean, subreddit string, subreddit_id string, thumbnail string, title string, "
    "ups bigint, url string, year int, month int"
)

COMMUNITY_DDL = "subreddit_id string, subreddit string, in_study boolean, created bigint"

COMMENT_SCHEMA = _struct(COMMENT_DDL)
POST_SCHEMA = _struct(POST_DDL)
COMMUNITY_SCHEMA = _struct(COMMUNITY_DDL)

# Fields a dump record carries; year and month come from the folder layout.
COMMENT_RECORD_FIELDS = [f.name for f in COMMENT_SCHEMA.fields if f.name not in ("year", "month")]
POST_RECORD_FIELDS = [f.name for f in POST_SCHEMA.fields if f.name not in ("year", "month")]

DELETED_AUTHOR = "[deleted]"
