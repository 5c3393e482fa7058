"""Per-opportunity sales metrics: cycle times, volumes, status and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.jobs import load
from dealscope.plans import cycle_times as ct
from dealscope.plans import logs, status, volumes
from dealscope.sources.feeds import parse_design_feed, parse_director_feed, parse_site_feed


def approval_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from price finalized to contracting begun."""
    return ct.approval_time(load(spark, base_dir).milestones)


def credit_check_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from credit check start to its last outcome."""
    return ct.credit_check_time(load(spark, base_dir).milestones)


def pricing_desk_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from pricing-desk engagement to desk completion."""
    return ct.pricing_desk_time(load(spark, base_dir).milestones)


def price_to_sign_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from price validated to contract signed."""
    return ct.price_to_sign_time(load(spark, base_dir).milestones)


def negotiation_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from quote creation to price finalized."""
    return ct.negotiation_time(load(spark, base_dir).milestones)


def vp_approval_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from VP approval request to VP approval."""
    return ct.vp_approval_time(load(spark, base_dir).milestones)


def config_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from quote creation to price requested."""
    return ct.config_time(load(spark, base_dir).milestones)


def contracting_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from draft contract to contract signed."""
    return ct.contracting_time(load(spark, base_dir).milestones)


def export_check_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from export compliance check start to its last outcome."""
    return ct.export_check_time(load(spark, base_dir).milestones)


def initial_draft_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days (timestamp grain) from quote creation to the unpriced draft contract."""
    return ct.initial_draft_time(load(spark, base_dir).milestones)


def quote_priced_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from quote creation to price validated."""
    return ct.quote_priced_time(load(spark, base_dir).milestones)


def create_to_sign_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from opportunity creation to contract signed."""
    return ct.create_to_sign_time(load(spark, base_dir).milestones)


def create_to_won_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from first to last stage change of won opportunities."""
    return ct.create_to_won_time(load(spark, base_dir).stage_history)


def create_to_design_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from the first stage change to the latest Solve."""
    return ct.create_to_design_time(load(spark, base_dir).stage_history)


def stage0_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from the first stage change to the latest Qualify."""
    return ct.stage0_time(load(spark, base_dir).stage_history)


def stage1_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from the first Qualify to the latest Solve."""
    return ct.stage1_time(load(spark, base_dir).stage_history)


def quote_to_design_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from the first quote creation date to the latest Solve."""
    t = load(spark, base_dir)
    return ct.quote_to_design_time(t.milestones, t.stage_history)


def design_start_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from the latest Solve to the first design record."""
    t = load(spark, base_dir)
    return ct.design_start_lag(t.stage_history, parse_design_feed(t.landing_lines).accepted)


def design_team_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from form creation to release of the latest design-architect release."""
    return ct.design_team_time(load(spark, base_dir).team_forms)


def contract_execution_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per quote from first to last contract approval or download."""
    t = load(spark, base_dir)
    return ct.contract_execution_time(t.contract_log, t.milestones)


def final_contract_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per quote from association to the final contract download."""
    t = load(spark, base_dir)
    return ct.final_contract_time(t.contract_log, t.milestones)


def last_quote_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Milliseconds from opportunity creation to its latest quote."""
    return ct.last_quote_lag(load(spark, base_dir).milestones)


def product_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced line items per opportunity."""
    return volumes.product_count(load(spark, base_dir).price_lines)


def quote_activity_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Milestone rows per opportunity."""
    return volumes.quote_activity_count(load(spark, base_dir).milestones)


def quotes_per_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct quotes per opportunity."""
    return volumes.quotes_per_opportunity(load(spark, base_dir).milestones)


def vp_approval_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """VP approval milestone rows per opportunity and day."""
    return volumes.vp_approval_volume(load(spark, base_dir).milestones)


def vp_approval_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Custom VP approval milestone rows per opportunity."""
    return volumes.vp_approval_count(load(spark, base_dir).milestones)


def draft_priced_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced draft-contract milestone rows per active opportunity."""
    t = load(spark, base_dir)
    return volumes.draft_priced_volume(t.opportunities, t.milestones)


def draft_unpriced_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpriced draft-contract milestone rows per active opportunity."""
    t = load(spark, base_dir)
    return volumes.draft_unpriced_volume(t.opportunities, t.milestones)


def quotes_per_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked-quote rows per quote set, per opportunity."""
    return volumes.quotes_per_set(load(spark, base_dir).milestones)


def set_desk_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of pricing-desk rows over desk-touched quote sets."""
    t = load(spark, base_dir)
    return volumes.set_desk_share(t.milestones, t.stage_history)


def sites_per_linked_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites on each linked quote, dated at the link."""
    t = load(spark, base_dir)
    return volumes.sites_per_linked_quote(t.milestones, parse_site_feed(t.landing_lines).accepted)


def stage_visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows per opportunity and stage, with the total."""
    return volumes.stage_visit_counts(load(spark, base_dir).stage_history)


def current_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each opportunity's last real stage change after the cut-off date."""
    return status.current_status(load(spark, base_dir).stage_history)


def sla_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support requests finished before, after or on their due date."""
    return status.sla_outcome(load(spark, base_dir).support_requests)


def contract_completed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunities with a contract-signed milestone."""
    return status.contract_completed(load(spark, base_dir).milestones)


def desk_engaged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunities flagged by whether the pricing desk filed a form."""
    t = load(spark, base_dir)
    return status.desk_engaged(t.stage_history, t.team_forms)


def support_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunities flagged by support requests, team forms and design records."""
    t = load(spark, base_dir)
    designs = parse_design_feed(t.landing_lines).accepted
    return status.support_flags(t.stage_history, t.support_requests, t.team_forms, designs)


def sales_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each opportunity's director and zone VP through the owner's staff id."""
    t = load(spark, base_dir)
    return status.sales_hierarchy(t.opportunities, parse_director_feed(t.landing_lines).accepted)


def management_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each opportunity's director and zone VP, with its owner's path of managers."""
    t = load(spark, base_dir)
    return status.management_chain(t.opportunities, t.users, parse_director_feed(t.landing_lines).accepted)


def product_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct products per hierarchy level, per opportunity."""
    return status.product_rollup(load(spark, base_dir).price_lines)


def parallel_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base-quote milestone rows per opportunity long id."""
    return status.parallel_adoption(load(spark, base_dir).milestones)


def contract_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association, approval and download dates per contracted quote."""
    return status.contract_timeline(load(spark, base_dir).contract_log)


def contract_status_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest time of each status per contract document."""
    return status.contract_status_pivot(load(spark, base_dir).contract_log)


def stage_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage history without consecutive repeats."""
    return status.stage_change_log(load(spark, base_dir).stage_history)


def stage_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each opportunity's stage row as of the cut-off."""
    return logs.stage_as_of(load(spark, base_dir).stage_history)


def milestone_week_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week bounds and labels of every milestone date."""
    return logs.milestone_week_labels(load(spark, base_dir).milestones)


def milestone_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over milestone descriptions."""
    return logs.milestone_word_counts(load(spark, base_dir).milestones)


def win_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed and won opportunities and the win rate per quarter and segment."""
    t = load(spark, base_dir)
    return status.win_rate(t.stage_history, t.opportunities)


def stage_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """First entry, visits and time spent per opportunity and stage."""
    return status.stage_dwell(load(spark, base_dir).stage_history)


def stage_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunities reaching each pipeline stage and the share that advanced beyond it."""
    return status.stage_conversion(load(spark, base_dir).stage_history)
