"""Registry of batch jobs by name, used by the CLI."""

from tillmark.plans.passengers import load as passenger_load
from tillmark.plans.passengers import survival
from tillmark.plans.patients import (
    classifiers,
    exploration,
    preparation,
    structure,
    tuning,
)
from tillmark.plans.patients import load as patient_load
from tillmark.plans.retail import (
    audits,
    baskets,
    features,
    lines,
    outlook,
    payments,
    reports,
    return_models,
    sales,
    segments,
    study,
    traffic,
    visit_table,
    visits,
)
from tillmark.plans.vectors import voting

JOBS = {
    job.__name__: job
    for job in (
        study.visit_feature_table,
        study.return_model_training,
        study.return_study,
        visit_table.customer_visit_table,
        visit_table.visit_extract_export,
        payments.ticket_header,
        payments.drop_empty_tickets,
        lines.outlet_dimension,
        lines.payment_lines,
        lines.line_outlet_update,
        visits.customer_keys,
        visits.customer_visits,
        visits.return_label,
        visits.visit_frequency,
        baskets.best_sellers,
        baskets.basket_features,
        baskets.repeat_products,
        traffic.hourly_ticket_counts,
        traffic.ticket_calendar_features,
        features.monthly_spend_means,
        features.off_hours_model_set,
        reports.repeat_business_report,
        reports.visit_feature_describe,
        reports.visit_sample_transposed,
        reports.monthly_spend_describe,
        reports.strong_feature_correlations,
        reports.overall_repeat_rates,
        reports.repeat_rate_by_bin,
        reports.repeat_rate_by_spend,
        reports.store_monthly_return_rates,
        audits.pos_key_audit,
        audits.payment_exclusion_audit,
        audits.table_profile,
        audits.head_tail_rows,
        sales.item_median_amount,
        sales.approx_line_quartiles,
        sales.approx_best_sellers,
        sales.approx_monthly_customers,
        segments.customer_segments,
        segments.customer_segment_profile,
        segments.customer_segment_elbow,
        segments.approx_segment_silhouette,
        return_models.return_lasso_coefficients,
        return_models.return_logistic_grid,
        return_models.return_forest_importances,
        return_models.return_batch_scoring,
        outlook.return_model_without_leak,
        outlook.customer_return_outlook,
        passenger_load.passenger_csv_load,
        survival.passenger_survival_report,
        survival.common_titles,
        survival.passenger_clean,
        survival.passenger_groups,
        survival.high_survival_groups,
        patient_load.patient_csv_load,
        exploration.null_profile,
        exploration.patient_describe,
        exploration.diagnosis_shares,
        exploration.filled_patient_describe,
        exploration.describe_by_missing_skin,
        exploration.sample_rows_transposed,
        exploration.patient_correlation,
        exploration.diagnosis_rate_by_bin,
        preparation.patient_median_fill,
        preparation.patient_hand_clean,
        preparation.train_test_split,
        preparation.shuffle_splits,
        preparation.standard_scale,
        preparation.approx_median_fill,
        classifiers.stratified_baseline,
        classifiers.knn_neighbors,
        classifiers.knn_predict,
        classifiers.naive_bayes_predict,
        classifiers.score_report,
        classifiers.logistic_coefficients,
        classifiers.ridge_logistic_predict,
        classifiers.diagnosis_forest_predict,
        classifiers.diagnosis_forest_importances,
        classifiers.approx_knn_neighbors,
        tuning.diagnosis_model_comparison,
        tuning.knn_grid_search,
        tuning.logistic_grid_search,
        tuning.forest_grid_search,
        tuning.learning_curves,
        tuning.forest_learning_curves,
        tuning.logistic_learning_curves,
        structure.diagnosis_feature_set_comparison,
        structure.patient_clusters,
        structure.patient_cluster_profile,
        structure.named_patient_clusters,
        structure.patient_cluster_silhouette,
        structure.patient_cluster_elbow,
        structure.silhouette_sweep,
        structure.silhouette_by_diagnosis,
        structure.pca_explained_variance,
        structure.pca_whitened_scores,
        voting.vector_knn_weighted,
    )
}
