"""Explicit schemas for inputs that do not provide their own: streams and uploaded text files."""

CLAIMS_SCHEMA = """
    claim_id bigint, loss_year_mo int, franchisor_id bigint, contact_id bigint, city string, state_code string,
    zip string, loss_address_zip string, division_name string, display_name string, comm_or_res string,
    policy_holder_type string, loss_type string, loss_source_display_name string, loss_description string,
    note_count int, photo_count int, job_count int, claim_count int, started_flag int, estimate_total double
"""

BIN_SCORES_SCHEMA = (
    "claim_id bigint, split_name string, actual_bin string, probabilities array<double>"
)

HOUSES_SCHEMA = """
    house_id bigint, ms_sub_class string, ms_zoning string, lot_frontage double, lot_area int, alley string,
    neighborhood string, overall_qual int, overall_cond int, year_built int, bsmt_qual string, total_bsmt_sf int,
    central_air boolean, first_flr_sf int, gr_liv_area int, tot_rms_abv_grd int, bedroom_abv_gr int,
    kitchen_abv_gr int, kitchen_qual string, fireplace_qu string, garage_type string, garage_cars int,
    garage_area int, pool_qc string, fence string, misc_val int, sale_condition string, sale_date string,
    sale_price bigint
"""

UPLOADS_SCHEMA = "upload_id bigint, sent_at timestamp_ntz, file_name string, model_name string, file_bytes binary"

REGISTRY_REQUESTS_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, request_kind string, model_name string, new_name string,
    model_type string, list_of_features string, target_column string, rmse double, percent_error double,
    accuracy double, prec double, data_source string, unique_id_column string
"""
