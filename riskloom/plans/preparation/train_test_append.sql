-- Both application tables, stacked by column name.
SELECT
    source, sk_id_curr, target, name_contract_type, code_gender, flag_own_car, flag_own_realty,
    cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price, name_type_suite,
    name_income_type, name_education_type, name_family_status, name_housing_type, days_birth,
    days_employed, own_car_age, occupation_type, weekday_appr_process_start, organization_type,
    ext_source_1, ext_source_2, ext_source_3, fondkapremont_mode, housetype_mode, totalarea_mode,
    wallsmaterial_mode, emergencystate_mode, days_last_phone_change, flag_document_3,
    amt_req_credit_bureau_year
FROM (SELECT 'train' AS source, * FROM application_train
      UNION ALL BY NAME
      SELECT 'test' AS source, * FROM application_test)
