"""Explicit schemas for the raw inputs. Timestamps are timezone-naive and represent UTC."""

_METADATA_SCHEMA = (
    "meta_id bigint, title string, genres string, cast_names string, director string, "
    "num_votes bigint, average_vote double"
)

INPUT_SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "movies": "movie_id bigint, title string, genres string",
    "movie_metadata": _METADATA_SCHEMA,
    "metadata_updates": f"update_id bigint, put_at timestamp_ntz, {_METADATA_SCHEMA}",
    "tag_names": "tag_id bigint, tag string",
    "tag_scores": "movie_id bigint, tag_id bigint, relevance double",
    "movie_links": "movie_id bigint, meta_id bigint",
    "posts": (
        "post_id bigint, posted_at timestamp_ntz, collected_at timestamp_ntz, post_text string"
    ),
    "post_annotations": (
        "post_id bigint, spans array<struct<start_pos: int, end_pos: int, entity_type: string>>"
    ),
    "requests": (
        "request_id bigint, requested_at timestamp_ntz, user_id bigint, use_default boolean, "
        "genres array<string>"
    ),
    "movie_pages": "meta_id bigint, fetched_at timestamp_ntz, http_status int, html string",
    "source_lines": "delivery string, file_kind string, line_no bigint, line_text string",
    "entity_model": (
        "weight_id bigint, feature string, feature_value string, token_offset int, label string, "
        "weight int"
    ),
}

METADATA_COLUMNS = [field.split()[0] for field in _METADATA_SCHEMA.split(", ")]
