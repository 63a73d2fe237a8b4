"""Normalise free-text names to UTM values, and extract landing pages and hosts from URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    try_element_at,
    when,
)

from touchledger.functions.text import normalise_text

# Maps each known source to its medium and channel name aliases.
KNOWN_SOURCES = {
    "meta": ("cpc", ("facebook", "instagram", "meta", "social", "social_media")),
    "google": ("cpc", ("google", "search", "adwords", "organic")),
    "linkedin": ("cpc", ("linkedin",)),
    "newsletter": ("email", ("email", "newsletter")),
    "direct": (
        "direct",
        ("direct", "(direct)", "none", "(none)", "unknown", "nan", ""),
    ),
}

# For other sources, the first of these keywords found in the campaign type determines the medium.
MEDIUM_HINTS = {
    "email": "email",
    "organic": "organic",
    "influencer": "social",
    "social": "social",
}

DIRECT = "direct"
OTHER_MEDIUM = "other"
UNKNOWN_CAMPAIGN = "unknown_campaign"


def normalise_channel_name(*candidates: Column) -> Column:
    """Return the first non-null candidate, trimmed and lowercased, or an empty string."""
    return normalise_text(coalesce(*candidates, lit("")))


def _lookup_channel(channel: Column) -> Column:
    """Return a struct of source and medium for a known channel name, otherwise null."""
    entries = []
    for source, (medium, aliases) in KNOWN_SOURCES.items():
        source_medium = struct(lit(source).alias("source"), lit(medium).alias("medium"))
        for alias in aliases:
            entries += [lit(alias), source_medium]
    return try_element_at(create_map(*entries), channel)


def is_known_channel(channel: Column) -> Column:
    """Return whether a name from ``normalise_channel_name`` is a known alias."""
    return _lookup_channel(channel).isNotNull()


def utm_source(channel: Column) -> Column:
    """Map a name from ``normalise_channel_name`` to its source; unknown names pass through."""
    return coalesce(_lookup_channel(channel)["source"], channel)


def utm_medium(channel: Column, campaign_type: Column) -> Column:
    """Return a known channel's medium, or infer the medium from the campaign type."""
    type_lower = lower(campaign_type)
    inferred = [
        when(type_lower.contains(keyword), medium)
        for keyword, medium in MEDIUM_HINTS.items()
    ]
    return coalesce(_lookup_channel(channel)["medium"], *inferred, lit(OTHER_MEDIUM))


def utm_campaign(campaign_type: Column) -> Column:
    """Lowercase a campaign name and join its Unicode alphanumeric words with underscores."""
    words = regexp_extract_all(lower(campaign_type), lit(r"[\p{L}\p{N}]+"), 0)
    return when(size(words) > 0, array_join(words, "_")).otherwise(UNKNOWN_CAMPAIGN)


def landing_page(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def referrer_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if the URL has no scheme."""
    return when(url.contains("://"), lower(regexp_extract(url, "://([^/:?#]*)", 1)))
