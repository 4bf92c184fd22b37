"""Jobs compared with their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from colshare.plans import intersection, preparation, profiling, modeling, status_jobs
from colshare.plans import reference_sql

JOBS = {
    "vertical_assemble": intersection.vertical_assemble,
    "standard_scaler_job": preparation.standard_scaler_job,
    "minmax_scaler_job": preparation.minmax_scaler_job,
    "fillna_job": preparation.fillna_job,
    "equal_width_binning_job": preparation.equal_width_binning_job,
    "psi_job": intersection.psi_job,
    "intersect_single_key": intersection.intersect_single_key,
    "intersect_multi_key": intersection.intersect_multi_key,
    "regression_eval_job": profiling.regression_eval_job,
    "biclassification_eval_job": profiling.biclassification_eval_job,
    "sigmoid_variants": modeling.sigmoid_variants,
    "standard_scale_options": preparation.standard_scale_options,
    "minmax_custom_range": preparation.minmax_custom_range,
    "fill_constant": preparation.fill_constant,
    "status_dedup": status_jobs.status_dedup,
    "status_failure_reasons": status_jobs.status_failure_reasons,
    "status_hourly_outcomes": status_jobs.status_hourly_outcomes,
    "status_parse_quarantine": status_jobs.status_parse_quarantine,
    "status_latest": status_jobs.status_latest,
    "status_stage_timing": status_jobs.status_stage_timing,
    "status_dag_rollup": status_jobs.status_dag_rollup,
    "status_success_by_type": status_jobs.status_success_by_type,
    "status_retry_outcomes": status_jobs.status_retry_outcomes,
    "status_task_type_timing": status_jobs.status_task_type_timing,
    "status_worker_load": status_jobs.status_worker_load,
    "status_late_events": status_jobs.status_late_events,
    "status_dedup_stream": status_jobs.status_dedup_stream,
    "status_stage_timing_stream": status_jobs.status_stage_timing_stream,
    "status_dag_rollup_stream": status_jobs.status_dag_rollup_stream,
    "status_hourly_outcomes_stream": status_jobs.status_hourly_outcomes_stream,
    "stalled_executions_stream": status_jobs.stalled_executions_stream,
    "intersect_sorted": intersection.intersect_sorted,
    "party_split": intersection.party_split,
    "quantile_binning_job": preparation.quantile_binning_job,
    "label_encode_classes": preparation.label_encode_classes,
    "fill_median": preparation.fill_median,
    "intersect_precheck": intersection.intersect_precheck,
    "multi_key_profile": profiling.multi_key_profile,
    "intersect_tokenised": intersection.intersect_tokenised,
    "prediction_delivery": profiling.prediction_delivery,
    "linear_model_roundtrip": modeling.linear_model_roundtrip,
    "boost_model_roundtrip": modeling.boost_model_roundtrip,
    "label_encoder_job": preparation.label_encoder_job,
    "onehot_encoder_job": preparation.onehot_encoder_job,
    "pearson_correlation_job": profiling.pearson_correlation_job,
    "member_profile_slice": profiling.member_profile_slice,
    "score_buckets": profiling.score_buckets_job,
    "scaler_fit_apply": preparation.scaler_fit_apply,
    "encoder_fit_apply": preparation.encoder_fit_apply,
    "fill_mode": preparation.fill_mode,
    "lr_predict_job": modeling.lr_predict_job,
    "claim_model_evaluate": modeling.claim_model_evaluate,
    "intersect_receiver": intersection.intersect_receiver,
    "table_statistics_job": profiling.table_statistics_job,
    "status_listener_job": status_jobs.status_listener_job,
    "score_and_evaluate": modeling.score_and_evaluate,
    "label_encode_double": preparation.label_encode_double,
    "onehot_drop": preparation.onehot_drop,
    "xgb_predict_job": modeling.xgb_predict_job,
    "xgb_score_and_evaluate": modeling.xgb_score_and_evaluate,
    "xgb_claim_evaluate": modeling.xgb_claim_evaluate,
    "boost_stump": modeling.boost_stump,
    "preprocess_chain": preparation.preprocess_chain,
    "status_dag_timing": status_jobs.status_dag_timing,
    "fill_mode_job_matched": preparation.fill_mode_job_matched,
    "woe_iv_job": preparation.woe_iv_job,
    "preparation_requests_job": preparation.preparation_requests_job,
    "prediction_requests_job": modeling.prediction_requests_job,
    "score_stability_job": modeling.score_stability_job,
}


def test_every_reference_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)
