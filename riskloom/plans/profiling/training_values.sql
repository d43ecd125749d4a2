-- One row per row of application_train and numeric feature; x is null if it is missing.
SELECT sk_id_curr, target, feature, nullif(value, 'NaN') AS x
FROM application_train UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (
    sk_id_curr, target, code_gender, flag_own_car, flag_own_realty, name_contract_type,
    name_type_suite, name_income_type, name_education_type, name_family_status, name_housing_type,
    occupation_type, weekday_appr_process_start, organization_type, fondkapremont_mode,
    housetype_mode, wallsmaterial_mode, emergencystate_mode))))
