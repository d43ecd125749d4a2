-- One row per row of application_test and category column, with the column's place.
SELECT
    sk_id_curr, code_gender, unnest(range(13)) AS place,
    unnest([name_contract_type, name_type_suite, name_income_type, name_education_type,
            name_family_status, name_housing_type, occupation_type, weekday_appr_process_start,
            organization_type, fondkapremont_mode, housetype_mode, wallsmaterial_mode,
            emergencystate_mode]) AS category
FROM application_test
