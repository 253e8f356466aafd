"""Record layouts for job inputs."""

from sparkworks.functions.values import DATE, INTEGER, INTEGERS, NUMBER
from sparkworks.sources.delimited import Field, Layout

_EMPLOYEE_DETAILS = (
    Field("dept_id", 1, trimmed=True),
    Field("salary", 2, INTEGER, trimmed=True),
    Field("emp_info", 3, trimmed=True),
)

# emp_id|dept_id|salary|emp_info
EMPLOYEE = Layout(
    "employees",
    (Field("emp_id", 0, INTEGER, trimmed=True), *_EMPLOYEE_DETAILS),
    separator="|",
    packed=True,
)
# Same format for jobs that only pass emp_id through, so any string is accepted.
EMPLOYEE_ANY_ID = Layout(
    "employees",
    (Field("emp_id", 0, trimmed=True), *_EMPLOYEE_DETAILS),
    separator="|",
    packed=True,
)

# id|price|code and code|name for lookups: all fields are strings, and empty ones are dropped.
PRODUCT = Layout(
    "products",
    (Field("id", 0), Field("price", 1), Field("code", 2)),
    separator="|",
    packed=True,
)
CODE = Layout("codes", (Field("code", 0), Field("name", 1)), separator="|", packed=True)

# Same formats for relational joins: fields are typed, and empty ones keep their position.
TYPED_PRODUCT = Layout(
    "products",
    (Field("id", 0, INTEGER), Field("price", 1, INTEGER), Field("code", 2)),
    separator="|",
)
POSITIONAL_CODE = Layout("codes", CODE.fields, separator="|")

# movie_id::title (year)::genre|genre|...
MOVIE = Layout("movies", (Field("title", 1), Field("genres", 2)), separator="::")

# video_id|uploader|age|category & category|seconds|views|rating
VIDEO = Layout(
    "videos",
    (
        Field("video_id", 0),
        Field("categories", 3),
        Field("rating", 6, NUMBER, trimmed=True),
    ),
    separator="|",
)

# region,month/day/year,vehicles,trips
TRIP = Layout(
    "trips",
    (
        Field("region", 0),
        Field("trip_date", 1, DATE, problem="bad_date"),
        Field("vehicles", 2, INTEGER, problem="bad_number"),
        Field("trips", 3, INTEGER, problem="bad_number"),
    ),
    separator=",",
)

# row column value
MATRIX_CELL = Layout(
    "cells", (Field("i", 0, INTEGER), Field("j", 1, INTEGER), Field("v", 2, INTEGER))
)

# page target target ...
ADJACENCY = Layout(
    "links", (Field("src", 0, INTEGER), Field("targets", 1, INTEGERS, rest=True))
)

# x y
POINT = Layout(
    "points",
    (
        Field("x", 0, NUMBER),
        Field("y", 1, NUMBER),
        Field("x_text", 0),
        Field("y_text", 1),
    ),
)

# Outputs of previous runs, used for warm starts: "centre_id x y" and "page rank"
CENTRE = Layout(
    "centres",
    (Field("centre_id", 0, INTEGER), Field("x", 1, NUMBER), Field("y", 2, NUMBER)),
)
RANK = Layout("ranks", (Field("page", 0, INTEGER), Field("rank", 1, NUMBER)))


def vector_layout(dimensions: int) -> Layout:
    """Build a layout that reads the first ``dimensions`` tokens as numbers ``x0``, ``x1``, etc."""
    return Layout(
        "points", tuple(Field(f"x{axis}", axis, NUMBER) for axis in range(dimensions))
    )
