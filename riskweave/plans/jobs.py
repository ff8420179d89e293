"""One runnable job per query: each takes a session and the folder holding the input tables.

Every job pins the session time zone to UTC (all date-time text is UTC), reads
the tables it needs, and returns a DataFrame; jobs whose purpose is to write a
table write it and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import contact_numbers as contact_numbers_col
from riskweave.functions.times import seconds_to_text
from riskweave.operators import applications as app_ops
from riskweave.operators import changes as change_ops
from riskweave.operators import events as event_ops
from riskweave.operators import graph as graph_ops
from riskweave.operators import keys as key_ops
from riskweave.operators import links as link_ops
from riskweave.operators import neighbours as neighbour_ops
from riskweave.operators import reasons as reason_ops
from riskweave.operators import reconciliation as reconciliation_ops
from riskweave.operators import risk as risk_ops
from riskweave.operators import signatures as signature_ops
from riskweave.operators import timeline as timeline_ops
from riskweave.plans import extraction
from riskweave.session import cut_lineage, stored, use_utc
from riskweave.sinks.tables import overwrite_table, preview, publish
from riskweave.sources import dictionaries as dict_ops
from riskweave.sources.tables import ID_HISTORY, MOBILE_HISTORY, applications_scan as scan_applications
from riskweave.sources.tables import flatten_history, read_table

# Names of the tables written by the jobs that publish or quarantine rows.
EVENT_QUARANTINE = "event_quarantine"
APPLICATION_QUARANTINE = "application_quarantine"
ID_HISTORY_CONSOLIDATED = "id_history_consolidated"
MOBILE_HISTORY_CONSOLIDATED = "mobile_history_consolidated"
SIGNATURE_TABLE = "signature_table"
ONE_SIDED_EVENTS = "one_sided_events"
CANONICAL_APPLICATIONS = "canonical_loan_applications"
CANONICAL_ID_HISTORIES = "canonical_id_histories"
CANONICAL_MOBILE_HISTORIES = "canonical_mobile_histories"

# Input tables a data folder holds.
INPUT_TABLES = (
    "loan_applications",
    "id_histories",
    "mobile_histories",
    "reason_lines",
    "line_outcomes",
    "norm_lines",
    "label_lines",
)


class Tables:
    """Lazy access to the input tables of one data folder, in a UTC session."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def id_events(self) -> DataFrame:
        return flatten_history(self.id_histories, ID_HISTORY)

    def mobile_events(self) -> DataFrame:
        return flatten_history(self.mobile_histories, MOBILE_HISTORY)

    def applicant_histories(self) -> DataFrame:
        """Identity histories of applicants only, so that no other history is shuffled event by event."""
        return link_ops.history_subset(self.id_histories, self.loan_applications.select(F.col("value").alias("id")), "id")

    def declared_phone_histories(self) -> DataFrame:
        """Phone histories of phones declared on applications only."""
        return link_ops.history_subset(self.mobile_histories, self.loan_applications.select("mobile"), "mobile")

    def applicant_events(self) -> DataFrame:
        return flatten_history(self.applicant_histories(), ID_HISTORY)

    def declared_phone_events(self) -> DataFrame:
        return flatten_history(self.declared_phone_histories(), MOBILE_HISTORY)


# Scans and time columns


def applications_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with identity, declared phone and date renamed apply_dt."""
    return scan_applications(Tables(spark, data_dir).loan_applications)


def normalize_apply_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application dates read as UTC instants, NULL when unreadable."""
    return app_ops.normalize_apply_time(Tables(spark, data_dir).loan_applications)


def text_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application dates in full date-time form read back into epoch seconds."""
    return app_ops.text_to_epoch(Tables(spark, data_dir).loan_applications)


def id_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity histories flattened to one typed row per event."""
    return Tables(spark, data_dir).id_events()


def mobile_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone histories flattened to one typed row per event."""
    return Tables(spark, data_dir).mobile_events()


def clean_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid identity-history events with their whole epoch second."""
    ev = event_ops.valid_events(Tables(spark, data_dir).id_events())
    return ev.select("id", "eventoccurtime", "event_s")


def epoch_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid identity-history event times written as UTC date-time text."""
    ev = event_ops.valid_events(Tables(spark, data_dir).id_events())
    return ev.select("id", "event_s", seconds_to_text(F.col("event_s")).alias("event_text"))


def action_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action key of each valid identity-history event."""
    ev = event_ops.valid_events(Tables(spark, data_dir).id_events())
    return ev.select("id", "event_s", event_ops.action_key_text().alias("action_key"))


def contact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contact phone numbers quoted in each event's contact list."""
    ev = Tables(spark, data_dir).id_events()
    return ev.select("id", "contact_mobile", contact_numbers_col(F.col("contact_mobile")).alias("contacts"))


def whole_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each valid event to each application of its identity."""
    t = Tables(spark, data_dir)
    return timeline_ops.whole_days_between(t.loan_applications, t.applicant_events())


def events_up_to_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with their identity's events at or before application time."""
    t = Tables(spark, data_dir)
    return timeline_ops.events_up_to_application(t.loan_applications, t.applicant_events())


def events_in_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with their identity's events in the 720-day look-back."""
    t = Tables(spark, data_dir)
    return timeline_ops.events_in_lookback(t.loan_applications, t.applicant_events())


# Quality


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with unreadable times from both histories, written to a quarantine table."""
    t = Tables(spark, data_dir)
    rejects = event_ops.event_rejects(t.id_histories, ID_HISTORY).unionByName(
        event_ops.event_rejects(t.mobile_histories, MOBILE_HISTORY)
    )
    return publish(rejects, EVENT_QUARANTINE)


def application_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with no identity or an unreadable date, written to a quarantine table."""
    return publish(app_ops.application_rejects(Tables(spark, data_dir).loan_applications), APPLICATION_QUARANTINE)


def declared_phone_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared phone: distinct applicants and applications declaring it."""
    return app_ops.declared_phone_sharing(Tables(spark, data_dir).loan_applications)


def declared_phone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared phone and month: new applicants declaring it and the running total."""
    return app_ops.declared_phone_growth(Tables(spark, data_dir).loan_applications)


# Bursts and histories


def burst_dedup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity histories without bursts of repeated actions."""
    return event_ops.kept_history_events(Tables(spark, data_dir).id_histories, ID_HISTORY)


def burst_dedup_mobiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone histories without bursts of repeated actions."""
    return event_ops.kept_history_events(Tables(spark, data_dir).mobile_histories, MOBILE_HISTORY)


def burst_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identity: events, readable events and events surviving burst removal."""
    return event_ops.burst_statistics(Tables(spark, data_dir).id_histories, ID_HISTORY)


def capped_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identity: capped distinct counts of the five signature fields over the whole history."""
    return event_ops.capped_distinct_counts(Tables(spark, data_dir).id_histories, ID_HISTORY)


def history_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One identity history row per identity with each distinct event once, written as a table."""
    merged = event_ops.consolidate_history(Tables(spark, data_dir).id_histories, ID_HISTORY)
    return publish(merged, ID_HISTORY_CONSOLIDATED)


def mobile_history_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One phone history row per phone with each distinct event once, written as a table."""
    merged = event_ops.consolidate_history(Tables(spark, data_dir).mobile_histories, MOBILE_HISTORY)
    return publish(merged, MOBILE_HISTORY_CONSOLIDATED)


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few rows of each history, with their key and number of events, for a person to look at."""
    t = Tables(spark, data_dir)
    ids = preview(t.id_histories.select(F.lit("id_histories").alias("source"), F.col("id").alias("key"), F.size("id_value").alias("n_events")))
    mobs = preview(
        t.mobile_histories.select(
            F.lit("mobile_histories").alias("source"), F.col("mobile").alias("key"), F.size("mobile_value").alias("n_events")
        )
    )
    return ids.unionByName(mobs)


# Signatures


def id_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity activity signature of each distinct application."""
    t = Tables(spark, data_dir)
    kept = event_ops.kept_history_events(t.applicant_histories(), ID_HISTORY)
    return signature_ops.signatures(t.loan_applications, kept, "value", "id")


def mobile_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-phone activity signature of each distinct application."""
    t = Tables(spark, data_dir)
    kept = event_ops.kept_history_events(t.declared_phone_histories(), MOBILE_HISTORY)
    return signature_ops.signatures(t.loan_applications, kept, "mobile", "mobile")


def signature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive applications of an identity whose signature counts changed, and which fields changed."""
    t = Tables(spark, data_dir)
    kept = event_ops.kept_history_events(t.applicant_histories(), ID_HISTORY)
    return change_ops.signature_changes(signature_ops.signatures(t.loan_applications, kept, "value", "id"))


def approx_entity_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped distinct counts behind each identity signature (computed exactly)."""
    t = Tables(spark, data_dir)
    kept = event_ops.kept_history_events(t.applicant_histories(), ID_HISTORY)
    sig = signature_ops.signatures(t.loan_applications, kept, "value", "id", uncapped=True)
    names = ("mobile", "idnumber", "device", "email", "qq")
    return sig.select(
        "id", "apply_dt", *[F.col(f"n_{n}").cast("double").alias(f"est_{n}") for n in names]
    )


# Links


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and phone: how often the phone is linked up to application time."""
    t = Tables(spark, data_dir)
    return link_ops.link_counts(t.loan_applications, t.applicant_events(), "value", "id", store=True)


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the 50 most linked phones with their rank."""
    t = Tables(spark, data_dir)
    return link_ops.top_links(t.loan_applications, t.applicant_events(), "value", "id", store=True)


def entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the top 50 linked phones packed as text."""
    t = Tables(spark, data_dir)
    ranked = link_ops.top_links(t.loan_applications, t.applicant_events(), "value", "id", store=True)
    return link_ops.pack_links(t.loan_applications, ranked, "value", "id")


def entity_links_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the top 50 linked phones counting only the 720-day look-back."""
    t = Tables(spark, data_dir)
    return link_ops.top_links(
        t.loan_applications, t.applicant_events(), "value", "id",
        lookback_seconds=link_ops.LINK_LOOKBACK_SECONDS, keep_empty=True, store=True,
    )


def entity_links_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the top 50 neighbours with the device id as link field."""
    t = Tables(spark, data_dir)
    return link_ops.top_links(
        t.loan_applications, t.applicant_events(), "value", "id", link_field="deviceid", keep_empty=True, store=True
    )


def mobile_id_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the top 50 identity numbers and contacts linked to the declared phone."""
    t = Tables(spark, data_dir)
    return link_ops.top_links(
        t.loan_applications, t.declared_phone_events(), "mobile", "mobile", link_field="idnumber", keep_empty=True, store=True
    )


def _edges(t: Tables) -> DataFrame:
    return link_ops.link_edges(t.loan_applications, t.applicant_events(), store=True)


def offline_link_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identity-phone edges, published with both history subsets."""
    t = Tables(spark, data_dir)
    return extraction.offline_link_extraction(t.loan_applications, t.id_histories, t.mobile_histories).edges


def declared_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edges with every application's own identity-phone pair appended."""
    t = Tables(spark, data_dir)
    return link_ops.declared_edges(_edges(t), t.loan_applications)


def history_subset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity history rows of the edge identities, which are all applicants."""
    t = Tables(spark, data_dir)
    return t.applicant_histories()


def history_subset_mobiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone history rows of the edge phones."""
    t = Tables(spark, data_dir)
    return link_ops.history_subset(t.mobile_histories, _edges(t).select("mobile"), "mobile")


# Neighbours and graph


def _id_hash(t: Tables) -> DataFrame:
    kept = event_ops.kept_history_events(t.applicant_histories(), ID_HISTORY)
    return neighbour_ops.identity_signature_stage(signature_ops.signatures(t.loan_applications, kept, "value", "id"))


def _mob_hash(t: Tables) -> DataFrame:
    kept = event_ops.kept_history_events(t.declared_phone_histories(), MOBILE_HISTORY)
    sig = signature_ops.signatures(t.loan_applications, kept, "mobile", "mobile")
    return sig.select("mobile", "apply_dt", F.col("signature").alias("mob_hash"))


def ids_by_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge phone: sorted distinct signatures of its identities' applications."""
    t = Tables(spark, data_dir)
    return neighbour_ops.ids_by_mobile(_edges(t), _id_hash(t))


def mobiles_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge identity: sorted distinct signatures of applications declaring its phones."""
    t = Tables(spark, data_dir)
    return neighbour_ops.mobiles_by_id(stored(_edges(t), "edges"), stored(_mob_hash(t), "phone-signatures"))


def neighbour_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both neighbour-signature lists, after publishing every stage of the batch."""
    t = Tables(spark, data_dir)
    return extraction.offline_batch(t.loan_applications, t.id_histories, t.mobile_histories).lists


def offline_batch_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch and return the published identity signature stage."""
    t = Tables(spark, data_dir)
    return extraction.offline_batch(t.loan_applications, t.id_histories, t.mobile_histories).id_hash


def application_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide feature table per application, written as a catalog table."""
    t = Tables(spark, data_dir)
    return extraction.application_feature_table(t.loan_applications, t.id_histories, t.mobile_histories)


def signature_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the signature table with the applicants and application dates."""
    apps = Tables(spark, data_dir).loan_applications
    return overwrite_table(apps.select(F.col("value").alias("uid"), F.col("test_date").alias("date")), SIGNATURE_TABLE)


def phone_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge phone: distinct linked identities."""
    return graph_ops.phone_link_degrees(_edges(Tables(spark, data_dir)))


def identity_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge identity: distinct linked phones."""
    return graph_ops.identity_link_degrees(_edges(Tables(spark, data_dir)))


def approx_phone_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge phone: estimated distinct linked identities."""
    return graph_ops.approx_phone_degrees(_edges(Tables(spark, data_dir)))


def shared_phone_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge identity: other identities sharing one of its phones."""
    return graph_ops.shared_phone_identities(_edges(Tables(spark, data_dir)))


def link_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the link graph, labelled by their smallest identity."""
    return graph_ops.connected_components(_edges(Tables(spark, data_dir)))


def pit_safe_neighbour_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and linked phone: signatures of other identities linked to it no later."""
    t = Tables(spark, data_dir)
    ranked = link_ops.top_links(t.loan_applications, t.applicant_events(), "value", "id")
    kept = event_ops.kept_history_events(t.applicant_histories(), ID_HISTORY)
    sigs = signature_ops.signatures(t.loan_applications, kept, "value", "id")
    return neighbour_ops.pit_safe_neighbour_signatures(stored(ranked, "ranked-links"), sigs)


# Dictionaries


def numeric_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token norms from the norm lines."""
    return dict_ops.numeric_dictionary(Tables(spark, data_dir).norm_lines)


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-window, event-label and partner-label dictionaries."""
    return dict_ops.label_dictionary(Tables(spark, data_dir).label_lines)


def vocabulary_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-type vocabulary in line order."""
    return dict_ops.vocabulary_list(Tables(spark, data_dir).label_lines)


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of vocabulary event types in their own spelling and lower case."""
    return dict_ops.event_labels(Tables(spark, data_dir).label_lines)


def dictionary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary lines that are not used, with the reason."""
    t = Tables(spark, data_dir)
    return dict_ops.dictionary_rejects(t.norm_lines, t.label_lines)


# Reasons


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tokens and scoring date of each token line."""
    return reason_ops.sentence_tokens(Tables(spark, data_dir).reason_lines)


def drop_stop_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tokens of each line without stop tokens."""
    return reason_ops.feature_tokens(Tables(spark, data_dir).reason_lines)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each feature token in each line."""
    return reason_ops.term_frequency(Tables(spark, data_dir).reason_lines)


def token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, norm and weight of each token in each line."""
    t = Tables(spark, data_dir)
    return reason_ops.token_weights(t.reason_lines, t.norm_lines)


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-norm tokens of each line."""
    t = Tables(spark, data_dir)
    return reason_ops.top_tokens(t.reason_lines, t.norm_lines)


def unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without a norm, with their lines and uses."""
    t = Tables(spark, data_dir)
    return reason_ops.unknown_tokens(t.reason_lines, t.norm_lines)


def decode_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable label of every distinct feature token."""
    t = Tables(spark, data_dir)
    return reason_ops.decode_reasons(t.reason_lines, t.label_lines)


def first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded labels of each line's top tokens, repeats removed."""
    t = Tables(spark, data_dir)
    return reason_ops.first_occurrence(t.reason_lines, t.norm_lines, t.label_lines)


def reason_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four reason slots of each line."""
    t = Tables(spark, data_dir)
    return reason_ops.reason_slot_table(t.reason_lines, t.norm_lines, t.label_lines)


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading reasons of each line, tokens ranked by norm."""
    t = Tables(spark, data_dir)
    return reason_ops.top_reasons(t.reason_lines, t.norm_lines, t.label_lines)


def top_reasons_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading reasons of each line, tokens ranked by weight."""
    t = Tables(spark, data_dir)
    return reason_ops.top_reasons(t.reason_lines, t.norm_lines, t.label_lines, rank_by="weight")


def unpack_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed link text read back into one row per application and linked phone."""
    return link_ops.unpack_ranked_links(entity_links(spark, data_dir).select("id", "apply_dt", "links"))


def key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of an identity number or phone with its canonical form."""
    t = Tables(spark, data_dir)
    return key_ops.key_crosswalk(t.loan_applications, t.id_histories, t.mobile_histories)


def canonical_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write applications and both histories with canonical keys; return how many events each application now meets."""
    t = Tables(spark, data_dir)
    return key_ops.matched_history_sizes(
        publish(key_ops.canonical_applications(t.loan_applications), CANONICAL_APPLICATIONS),
        publish(key_ops.canonical_history(t.id_histories, ID_HISTORY), CANONICAL_ID_HISTORIES),
        publish(key_ops.canonical_history(t.mobile_histories, MOBILE_HISTORY), CANONICAL_MOBILE_HISTORIES),
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone, the events that both histories have or only one; the latter are written as a table."""
    t = Tables(spark, data_dir)
    events = cut_lineage(reconciliation_ops.phone_events(t.id_histories, t.mobile_histories))
    publish(reconciliation_ops.one_sided_events(events), ONE_SIDED_EVENTS)
    return reconciliation_ops.reconciled_phones(events)


# Risk scores


def sentence_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score of every token line by a model trained on early lines whose loan ended."""
    t = Tables(spark, data_dir)
    return risk_ops.risk_scores(t.reason_lines, risk_ops.train_risk_model(t.reason_lines, t.line_outcomes))


def score_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid loans in each tenth of the risk score, over later lines whose loan ended."""
    t = Tables(spark, data_dir)
    return risk_ops.score_bands(sentence_risk_score(spark, data_dir), t.reason_lines, t.line_outcomes)


def token_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often unpaid loans carry each feature token than repaid ones."""
    t = Tables(spark, data_dir)
    return risk_ops.token_risk_weights(t.reason_lines, t.line_outcomes, t.label_lines)


def token_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's feature tokens have moved from those that the risk model was trained on."""
    return risk_ops.token_drift(Tables(spark, data_dir).reason_lines)
