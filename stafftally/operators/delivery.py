"""Mail content and recipients for each agency's report. Sending is left to a mailer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from stafftally.functions.text import split_comma_list, strip
from stafftally.period import ReportingPeriod

REPORT_TITLE = "Staff Entries"


def report_name(owner_name: Column | str, title: str = REPORT_TITLE) -> Column:
    """Build an agency's period-independent report name, also used as its sheet name."""
    return concat(owner_name, lit(f" {title}"))


def report_file_name(name: Column, period: ReportingPeriod) -> Column:
    """Build the workbook file name from the report name and period."""
    return concat(name, lit(f" {period.key}.xlsx"))


def routed_reports(
    staff: DataFrame, routes: DataFrame, title: str = REPORT_TITLE
) -> DataFrame:
    """Return the agency_id, layout and report_name of every roster whose agency has a route."""
    routed = routes.join(staff.select("agency_id", "layout").distinct(), "agency_id")
    name = report_name("agency_name", title)
    return routed.select("agency_id", "layout", name.alias("report_name"))


def get_latest_routes(routes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate routes by `keys`, keeping the row with the highest route_id."""
    latest = max_by(struct(*routes.columns), "route_id").alias("route")
    return routes.groupBy(*keys).agg(latest).select("route.*")


def build_mail_messages(
    routes: DataFrame,
    period: ReportingPeriod,
    title: str = REPORT_TITLE,
    keys: Sequence[str] = ("agency_id",),
) -> DataFrame:
    """Build one message per route, keeping `keys` and splitting `send_to` and `cc` into arrays."""
    name = report_name("agency_name", title)
    subject = concat(name, lit(f" {period.key}"))
    return routes.select(
        *keys,
        split_comma_list("send_to").alias("send_to"),
        split_comma_list("cc").alias("cc"),
        "send_from",
        subject.alias("subject"),
        concat(subject, lit(" attached.")).alias("body"),
        report_file_name(name, period).alias("attachment_name"),
    )


def mail_status() -> Column:
    """Return the first reason a message cannot be sent, or 'queued'.

    Expects the columns from `build_mail_messages` plus workbook_path.
    """
    return (
        when(isnull("workbook_path"), "not_served")
        .when(isnull("subject"), "no_route")
        .when(size(concat("send_to", "cc")) == 0, "no_recipient")
        .when(coalesce(strip("send_from"), lit("")) == "", "no_sender")
        .otherwise("queued")
    )


def build_manifest(
    routes: DataFrame, period: ReportingPeriod, title: str = REPORT_TITLE
) -> DataFrame:
    """Return one row per message and recipient, numbered in list order with 'to' before 'cc'."""
    recipients = posexplode(concat("send_to", "cc")).alias("place", "recipient")
    recipient_kind = when(col("place") < size("send_to"), "to").otherwise("cc")
    return (
        build_mail_messages(routes, period, title)
        .select("*", recipients)
        .select(
            "agency_id",
            (col("place") + 1).alias("recipient_no"),
            recipient_kind.alias("recipient_kind"),
            "recipient",
            "send_from",
            "subject",
            "body",
            "attachment_name",
        )
    )


def find_delivery_gaps(staff: DataFrame, routes: DataFrame) -> DataFrame:
    """Find agencies whose report cannot be delivered, with the first matching reason as `gap`.

    'no_route': staff but no route. 'no_report': a route but no staff, so nothing to attach.
    'no_recipient' and 'no_sender': the route has no recipients or no sender, respectively.
    """
    staff_counts = staff.groupBy("agency_id").agg(count("*").alias("staff_rows"))
    recipient_count = size(concat(split_comma_list("send_to"), split_comma_list("cc")))
    gap = (
        when(isnull("agency_name"), "no_route")
        .when(col("staff_rows") == 0, "no_report")
        .when(recipient_count == 0, "no_recipient")
        .when(size(split_comma_list("send_from")) == 0, "no_sender")
    )
    return (
        routes.join(staff_counts, "agency_id", "full")
        .fillna({"staff_rows": 0})
        .select("agency_id", "agency_name", "staff_rows", gap.alias("gap"))
        .filter("gap IS NOT NULL")
    )
