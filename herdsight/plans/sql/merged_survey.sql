-- The merged survey table: columns every yearly extract has, in the first
-- extract's order, cast to one merged type, each row tagged with its year.
SELECT CAST(interview_key AS VARCHAR) AS interview_key,
       CAST(assignment_id AS BIGINT) AS assignment_id,
       CAST(interview_start AS TIMESTAMP) AS interview_start,
       CAST(hh_size AS INTEGER) AS hh_size,
       CAST(dzongkhag AS VARCHAR) AS dzongkhag,
       CAST(area AS VARCHAR) AS area,
       CAST(ai_services_used AS VARCHAR) AS ai_services_used,
       CAST(prod_yesno AS VARCHAR) AS prod_yesno,
       CAST(beehives_yesno AS VARCHAR) AS beehives_yesno,
       CAST(meat_yesno AS VARCHAR) AS meat_yesno,
       CAST(calf_y_n_brown_swiss_cross AS VARCHAR) AS calf_y_n_brown_swiss_cross,
       CAST(calf_y_n_doeb AS VARCHAR) AS calf_y_n_doeb,
       CAST(calf_y_n_mithun AS VARCHAR) AS calf_y_n_mithun,
       CAST(calf_y_n_jatsha AS VARCHAR) AS calf_y_n_jatsha,
       CAST(qty_prod_milk AS DOUBLE) AS qty_prod_milk,
       CAST(qty_consumed_milk AS DOUBLE) AS qty_consumed_milk,
       CAST(qty_processed_milk AS DOUBLE) AS qty_processed_milk,
       CAST(qty_sold_milk AS DOUBLE) AS qty_sold_milk,
       CAST(qty_sold_butter AS DOUBLE) AS qty_sold_butter,
       CAST(qty_prod_chicken AS DOUBLE) AS qty_prod_chicken,
       CAST(qty_prod_fish AS DOUBLE) AS qty_prod_fish,
       CAST(qty_prod_yakmeat AS DOUBLE) AS qty_prod_yakmeat,
       CAST(no_death_b_swiss_pure AS BIGINT) AS no_death_b_swiss_pure,
       CAST(no_death_b_swiss_cross AS BIGINT) AS no_death_b_swiss_cross,
       CAST(no_death_sheep AS BIGINT) AS no_death_sheep,
       CAST(no_death_pig AS BIGINT) AS no_death_pig,
       CAST(no_death_mithun AS BIGINT) AS no_death_mithun,
       CAST(no_death_zo AS VARCHAR) AS no_death_zo,
       CAST(no_death_cat AS BIGINT) AS no_death_cat,
       CAST(no_death_equine AS BIGINT) AS no_death_equine,
       CAST(no_death_buffalo AS BIGINT) AS no_death_buffalo,
       CAST(milching_jersey_cross AS INTEGER) AS milching_jersey_cross,
       CAST(milching_jersey_pure AS INTEGER) AS milching_jersey_pure,
       CAST(milching_doethra AS INTEGER) AS milching_doethra,
       CAST(dry_doethra AS INTEGER) AS dry_doethra,
       CAST(bullock_jatsha AS INTEGER) AS bullock_jatsha,
       CAST(brd_bull_jersey_cross AS INTEGER) AS brd_bull_jersey_cross,
       CAST(calf_female_jersey_cross AS INTEGER) AS calf_female_jersey_cross,
       CAST(calf_female_jersey_pure AS INTEGER) AS calf_female_jersey_pure,
       CAST(calf_male_jersey_cross AS INTEGER) AS calf_male_jersey_cross,
       CAST(male_progeny AS INTEGER) AS male_progeny,
       CAST(l_female_equine AS INTEGER) AS l_female_equine,
       CAST(l_female_poultry AS INTEGER) AS l_female_poultry,
       CAST(im_female_pig AS INTEGER) AS im_female_pig,
       CAST(im_female_sheep AS INTEGER) AS im_female_sheep,
       CAST(im_male_sheep AS INTEGER) AS im_male_sheep,
       CAST(other_livestock_cat AS INTEGER) AS other_livestock_cat,
       CAST(livestock_type_jersey_pure AS INTEGER) AS livestock_type_jersey_pure,
       CAST(livestock_type_buffalo AS INTEGER) AS livestock_type_buffalo,
       CAST(livestock_type_yanku_yankum AS INTEGER) AS livestock_type_yanku_yankum,
       CAST(livestock_type_jatsha_jatsham_1 AS INTEGER) AS livestock_type_jatsha_jatsham_1,
       CAST(livestock_type_nublang_thrabum AS INTEGER) AS livestock_type_nublang_thrabum,
       CAST(livestock_type_brown_swiss_cross AS INTEGER) AS livestock_type_brown_swiss_cross,
       CAST(livestock_type_jaba_1 AS INTEGER) AS livestock_type_jaba_1,
       CAST(fish_type_mrigal AS INTEGER) AS fish_type_mrigal,
       CAST(fish_type_cattla AS INTEGER) AS fish_type_cattla,
       CAST(fish_type_grass_carp AS INTEGER) AS fish_type_grass_carp,
       CAST(prod_type_cheese AS INTEGER) AS prod_type_cheese,
       CAST(prod_type_chugo AS INTEGER) AS prod_type_chugo,
       CAST(supervisor_note AS VARCHAR) AS supervisor_note,
       CAST(remarks AS VARCHAR) AS remarks,
       CAST(2020 AS INTEGER) AS year
FROM survey_2020
UNION ALL
SELECT CAST(interview_key AS VARCHAR) AS interview_key,
       CAST(assignment_id AS BIGINT) AS assignment_id,
       CAST(interview_start AS TIMESTAMP) AS interview_start,
       CAST(hh_size AS INTEGER) AS hh_size,
       CAST(dzongkhag AS VARCHAR) AS dzongkhag,
       CAST(area AS VARCHAR) AS area,
       CAST(ai_services_used AS VARCHAR) AS ai_services_used,
       CAST(prod_yesno AS VARCHAR) AS prod_yesno,
       CAST(beehives_yesno AS VARCHAR) AS beehives_yesno,
       CAST(meat_yesno AS VARCHAR) AS meat_yesno,
       CAST(calf_y_n_brown_swiss_cross AS VARCHAR) AS calf_y_n_brown_swiss_cross,
       CAST(calf_y_n_doeb AS VARCHAR) AS calf_y_n_doeb,
       CAST(calf_y_n_mithun AS VARCHAR) AS calf_y_n_mithun,
       CAST(calf_y_n_jatsha AS VARCHAR) AS calf_y_n_jatsha,
       CAST(qty_prod_milk AS DOUBLE) AS qty_prod_milk,
       CAST(qty_consumed_milk AS DOUBLE) AS qty_consumed_milk,
       CAST(qty_processed_milk AS DOUBLE) AS qty_processed_milk,
       CAST(qty_sold_milk AS DOUBLE) AS qty_sold_milk,
       CAST(qty_sold_butter AS DOUBLE) AS qty_sold_butter,
       CAST(qty_prod_chicken AS DOUBLE) AS qty_prod_chicken,
       CAST(qty_prod_fish AS DOUBLE) AS qty_prod_fish,
       CAST(qty_prod_yakmeat AS DOUBLE) AS qty_prod_yakmeat,
       CAST(no_death_b_swiss_pure AS BIGINT) AS no_death_b_swiss_pure,
       CAST(no_death_b_swiss_cross AS BIGINT) AS no_death_b_swiss_cross,
       CAST(no_death_sheep AS BIGINT) AS no_death_sheep,
       CAST(no_death_pig AS BIGINT) AS no_death_pig,
       CAST(no_death_mithun AS BIGINT) AS no_death_mithun,
       CAST(no_death_zo AS VARCHAR) AS no_death_zo,
       CAST(no_death_cat AS BIGINT) AS no_death_cat,
       CAST(no_death_equine AS BIGINT) AS no_death_equine,
       CAST(no_death_buffalo AS BIGINT) AS no_death_buffalo,
       CAST(milching_jersey_cross AS INTEGER) AS milching_jersey_cross,
       CAST(milching_jersey_pure AS INTEGER) AS milching_jersey_pure,
       CAST(milching_doethra AS INTEGER) AS milching_doethra,
       CAST(dry_doethra AS INTEGER) AS dry_doethra,
       CAST(bullock_jatsha AS INTEGER) AS bullock_jatsha,
       CAST(brd_bull_jersey_cross AS INTEGER) AS brd_bull_jersey_cross,
       CAST(calf_female_jersey_cross AS INTEGER) AS calf_female_jersey_cross,
       CAST(calf_female_jersey_pure AS INTEGER) AS calf_female_jersey_pure,
       CAST(calf_male_jersey_cross AS INTEGER) AS calf_male_jersey_cross,
       CAST(male_progeny AS INTEGER) AS male_progeny,
       CAST(l_female_equine AS INTEGER) AS l_female_equine,
       CAST(l_female_poultry AS INTEGER) AS l_female_poultry,
       CAST(im_female_pig AS INTEGER) AS im_female_pig,
       CAST(im_female_sheep AS INTEGER) AS im_female_sheep,
       CAST(im_male_sheep AS INTEGER) AS im_male_sheep,
       CAST(other_livestock_cat AS INTEGER) AS other_livestock_cat,
       CAST(livestock_type_jersey_pure AS INTEGER) AS livestock_type_jersey_pure,
       CAST(livestock_type_buffalo AS INTEGER) AS livestock_type_buffalo,
       CAST(livestock_type_yanku_yankum AS INTEGER) AS livestock_type_yanku_yankum,
       CAST(livestock_type_jatsha_jatsham_1 AS INTEGER) AS livestock_type_jatsha_jatsham_1,
       CAST(livestock_type_nublang_thrabum AS INTEGER) AS livestock_type_nublang_thrabum,
       CAST(livestock_type_brown_swiss_cross AS INTEGER) AS livestock_type_brown_swiss_cross,
       CAST(livestock_type_jaba_1 AS INTEGER) AS livestock_type_jaba_1,
       CAST(fish_type_mrigal AS INTEGER) AS fish_type_mrigal,
       CAST(fish_type_cattla AS INTEGER) AS fish_type_cattla,
       CAST(fish_type_grass_carp AS INTEGER) AS fish_type_grass_carp,
       CAST(prod_type_cheese AS INTEGER) AS prod_type_cheese,
       CAST(prod_type_chugo AS INTEGER) AS prod_type_chugo,
       CAST(supervisor_note AS VARCHAR) AS supervisor_note,
       CAST(remarks AS VARCHAR) AS remarks,
       CAST(2021 AS INTEGER) AS year
FROM survey_2021
UNION ALL
SELECT CAST(interview_key AS VARCHAR) AS interview_key,
       CAST(assignment_id AS BIGINT) AS assignment_id,
       CAST(interview_start AS TIMESTAMP) AS interview_start,
       CAST(hh_size AS INTEGER) AS hh_size,
       CAST(dzongkhag AS VARCHAR) AS dzongkhag,
       CAST(area AS VARCHAR) AS area,
       CAST(ai_services_used AS VARCHAR) AS ai_services_used,
       CAST(prod_yesno AS VARCHAR) AS prod_yesno,
       CAST(beehives_yesno AS VARCHAR) AS beehives_yesno,
       CAST(meat_yesno AS VARCHAR) AS meat_yesno,
       CAST(calf_y_n_brown_swiss_cross AS VARCHAR) AS calf_y_n_brown_swiss_cross,
       CAST(calf_y_n_doeb AS VARCHAR) AS calf_y_n_doeb,
       CAST(calf_y_n_mithun AS VARCHAR) AS calf_y_n_mithun,
       CAST(calf_y_n_jatsha AS VARCHAR) AS calf_y_n_jatsha,
       CAST(qty_prod_milk AS DOUBLE) AS qty_prod_milk,
       CAST(qty_consumed_milk AS DOUBLE) AS qty_consumed_milk,
       CAST(qty_processed_milk AS DOUBLE) AS qty_processed_milk,
       CAST(qty_sold_milk AS DOUBLE) AS qty_sold_milk,
       CAST(qty_sold_butter AS DOUBLE) AS qty_sold_butter,
       CAST(qty_prod_chicken AS DOUBLE) AS qty_prod_chicken,
       CAST(qty_prod_fish AS DOUBLE) AS qty_prod_fish,
       CAST(qty_prod_yakmeat AS DOUBLE) AS qty_prod_yakmeat,
       CAST(no_death_b_swiss_pure AS BIGINT) AS no_death_b_swiss_pure,
       CAST(no_death_b_swiss_cross AS BIGINT) AS no_death_b_swiss_cross,
       CAST(no_death_sheep AS BIGINT) AS no_death_sheep,
       CAST(no_death_pig AS BIGINT) AS no_death_pig,
       CAST(no_death_mithun AS BIGINT) AS no_death_mithun,
       CAST(no_death_zo AS VARCHAR) AS no_death_zo,
       CAST(no_death_cat AS BIGINT) AS no_death_cat,
       CAST(no_death_equine AS BIGINT) AS no_death_equine,
       CAST(no_death_buffalo AS BIGINT) AS no_death_buffalo,
       CAST(milching_jersey_cross AS INTEGER) AS milching_jersey_cross,
       CAST(milching_jersey_pure AS INTEGER) AS milching_jersey_pure,
       CAST(milching_doethra AS INTEGER) AS milching_doethra,
       CAST(dry_doethra AS INTEGER) AS dry_doethra,
       CAST(bullock_jatsha AS INTEGER) AS bullock_jatsha,
       CAST(brd_bull_jersey_cross AS INTEGER) AS brd_bull_jersey_cross,
       CAST(calf_female_jersey_cross AS INTEGER) AS calf_female_jersey_cross,
       CAST(calf_female_jersey_pure AS INTEGER) AS calf_female_jersey_pure,
       CAST(calf_male_jersey_cross AS INTEGER) AS calf_male_jersey_cross,
       CAST(male_progeny AS INTEGER) AS male_progeny,
       CAST(l_female_equine AS INTEGER) AS l_female_equine,
       CAST(l_female_poultry AS INTEGER) AS l_female_poultry,
       CAST(im_female_pig AS INTEGER) AS im_female_pig,
       CAST(im_female_sheep AS INTEGER) AS im_female_sheep,
       CAST(im_male_sheep AS INTEGER) AS im_male_sheep,
       CAST(other_livestock_cat AS INTEGER) AS other_livestock_cat,
       CAST(livestock_type_jersey_pure AS INTEGER) AS livestock_type_jersey_pure,
       CAST(livestock_type_buffalo AS INTEGER) AS livestock_type_buffalo,
       CAST(livestock_type_yanku_yankum AS INTEGER) AS livestock_type_yanku_yankum,
       CAST(livestock_type_jatsha_jatsham_1 AS INTEGER) AS livestock_type_jatsha_jatsham_1,
       CAST(livestock_type_nublang_thrabum AS INTEGER) AS livestock_type_nublang_thrabum,
       CAST(livestock_type_brown_swiss_cross AS INTEGER) AS livestock_type_brown_swiss_cross,
       CAST(livestock_type_jaba_1 AS INTEGER) AS livestock_type_jaba_1,
       CAST(fish_type_mrigal AS INTEGER) AS fish_type_mrigal,
       CAST(fish_type_cattla AS INTEGER) AS fish_type_cattla,
       CAST(fish_type_grass_carp AS INTEGER) AS fish_type_grass_carp,
       CAST(prod_type_cheese AS INTEGER) AS prod_type_cheese,
       CAST(prod_type_chugo AS INTEGER) AS prod_type_chugo,
       CAST(supervisor_note AS VARCHAR) AS supervisor_note,
       CAST(remarks AS VARCHAR) AS remarks,
       CAST(2022 AS INTEGER) AS year
FROM survey_2022
UNION ALL
SELECT CAST(interview_key AS VARCHAR) AS interview_key,
       CAST(assignment_id AS BIGINT) AS assignment_id,
       CAST(interview_start AS TIMESTAMP) AS interview_start,
       CAST(hh_size AS INTEGER) AS hh_size,
       CAST(dzongkhag AS VARCHAR) AS dzongkhag,
       CAST(area AS VARCHAR) AS area,
       CAST(ai_services_used AS VARCHAR) AS ai_services_used,
       CAST(prod_yesno AS VARCHAR) AS prod_yesno,
       CAST(beehives_yesno AS VARCHAR) AS beehives_yesno,
       CAST(meat_yesno AS VARCHAR) AS meat_yesno,
       CAST(calf_y_n_brown_swiss_cross AS VARCHAR) AS calf_y_n_brown_swiss_cross,
       CAST(calf_y_n_doeb AS VARCHAR) AS calf_y_n_doeb,
       CAST(calf_y_n_mithun AS VARCHAR) AS calf_y_n_mithun,
       CAST(calf_y_n_jatsha AS VARCHAR) AS calf_y_n_jatsha,
       CAST(qty_prod_milk AS DOUBLE) AS qty_prod_milk,
       CAST(qty_consumed_milk AS DOUBLE) AS qty_consumed_milk,
       CAST(qty_processed_milk AS DOUBLE) AS qty_processed_milk,
       CAST(qty_sold_milk AS DOUBLE) AS qty_sold_milk,
       CAST(qty_sold_butter AS DOUBLE) AS qty_sold_butter,
       CAST(qty_prod_chicken AS DOUBLE) AS qty_prod_chicken,
       CAST(qty_prod_fish AS DOUBLE) AS qty_prod_fish,
       CAST(qty_prod_yakmeat AS DOUBLE) AS qty_prod_yakmeat,
       CAST(no_death_b_swiss_pure AS BIGINT) AS no_death_b_swiss_pure,
       CAST(no_death_b_swiss_cross AS BIGINT) AS no_death_b_swiss_cross,
       CAST(no_death_sheep AS BIGINT) AS no_death_sheep,
       CAST(no_death_pig AS BIGINT) AS no_death_pig,
       CAST(no_death_mithun AS BIGINT) AS no_death_mithun,
       CAST(no_death_zo AS VARCHAR) AS no_death_zo,
       CAST(no_death_cat AS BIGINT) AS no_death_cat,
       CAST(no_death_equine AS BIGINT) AS no_death_equine,
       CAST(no_death_buffalo AS BIGINT) AS no_death_buffalo,
       CAST(milching_jersey_cross AS INTEGER) AS milching_jersey_cross,
       CAST(milching_jersey_pure AS INTEGER) AS milching_jersey_pure,
       CAST(milching_doethra AS INTEGER) AS milching_doethra,
       CAST(dry_doethra AS INTEGER) AS dry_doethra,
       CAST(bullock_jatsha AS INTEGER) AS bullock_jatsha,
       CAST(brd_bull_jersey_cross AS INTEGER) AS brd_bull_jersey_cross,
       CAST(calf_female_jersey_cross AS INTEGER) AS calf_female_jersey_cross,
       CAST(calf_female_jersey_pure AS INTEGER) AS calf_female_jersey_pure,
       CAST(calf_male_jersey_cross AS INTEGER) AS calf_male_jersey_cross,
       CAST(male_progeny AS INTEGER) AS male_progeny,
       CAST(l_female_equine AS INTEGER) AS l_female_equine,
       CAST(l_female_poultry AS INTEGER) AS l_female_poultry,
       CAST(im_female_pig AS INTEGER) AS im_female_pig,
       CAST(im_female_sheep AS INTEGER) AS im_female_sheep,
       CAST(im_male_sheep AS INTEGER) AS im_male_sheep,
       CAST(other_livestock_cat AS INTEGER) AS other_livestock_cat,
       CAST(livestock_type_jersey_pure AS INTEGER) AS livestock_type_jersey_pure,
       CAST(livestock_type_buffalo AS INTEGER) AS livestock_type_buffalo,
       CAST(livestock_type_yanku_yankum AS INTEGER) AS livestock_type_yanku_yankum,
       CAST(livestock_type_jatsha_jatsham_1 AS INTEGER) AS livestock_type_jatsha_jatsham_1,
       CAST(livestock_type_nublang_thrabum AS INTEGER) AS livestock_type_nublang_thrabum,
       CAST(livestock_type_brown_swiss_cross AS INTEGER) AS livestock_type_brown_swiss_cross,
       CAST(livestock_type_jaba_1 AS INTEGER) AS livestock_type_jaba_1,
       CAST(fish_type_mrigal AS INTEGER) AS fish_type_mrigal,
       CAST(fish_type_cattla AS INTEGER) AS fish_type_cattla,
       CAST(fish_type_grass_carp AS INTEGER) AS fish_type_grass_carp,
       CAST(prod_type_cheese AS INTEGER) AS prod_type_cheese,
       CAST(prod_type_chugo AS INTEGER) AS prod_type_chugo,
       CAST(supervisor_note AS VARCHAR) AS supervisor_note,
       CAST(remarks AS VARCHAR) AS remarks,
       CAST(2023 AS INTEGER) AS year
FROM survey_2023
UNION ALL
SELECT CAST(interview_key AS VARCHAR) AS interview_key,
       CAST(assignment_id AS BIGINT) AS assignment_id,
       CAST(interview_start AS TIMESTAMP) AS interview_start,
       CAST(hh_size AS INTEGER) AS hh_size,
       CAST(dzongkhag AS VARCHAR) AS dzongkhag,
       CAST(area AS VARCHAR) AS area,
       CAST(ai_services_used AS VARCHAR) AS ai_services_used,
       CAST(prod_yesno AS VARCHAR) AS prod_yesno,
       CAST(beehives_yesno AS VARCHAR) AS beehives_yesno,
       CAST(meat_yesno AS VARCHAR) AS meat_yesno,
       CAST(calf_y_n_brown_swiss_cross AS VARCHAR) AS calf_y_n_brown_swiss_cross,
       CAST(calf_y_n_doeb AS VARCHAR) AS calf_y_n_doeb,
       CAST(calf_y_n_mithun AS VARCHAR) AS calf_y_n_mithun,
       CAST(calf_y_n_jatsha AS VARCHAR) AS calf_y_n_jatsha,
       CAST(qty_prod_milk AS DOUBLE) AS qty_prod_milk,
       CAST(qty_consumed_milk AS DOUBLE) AS qty_consumed_milk,
       CAST(qty_processed_milk AS DOUBLE) AS qty_processed_milk,
       CAST(qty_sold_milk AS DOUBLE) AS qty_sold_milk,
       CAST(qty_sold_butter AS DOUBLE) AS qty_sold_butter,
       CAST(qty_prod_chicken AS DOUBLE) AS qty_prod_chicken,
       CAST(qty_prod_fish AS DOUBLE) AS qty_prod_fish,
       CAST(qty_prod_yakmeat AS DOUBLE) AS qty_prod_yakmeat,
       CAST(no_death_b_swiss_pure AS BIGINT) AS no_death_b_swiss_pure,
       CAST(no_death_b_swiss_cross AS BIGINT) AS no_death_b_swiss_cross,
       CAST(no_death_sheep AS BIGINT) AS no_death_sheep,
       CAST(no_death_pig AS BIGINT) AS no_death_pig,
       CAST(no_death_mithun AS BIGINT) AS no_death_mithun,
       CAST(no_death_zo AS VARCHAR) AS no_death_zo,
       CAST(no_death_cat AS BIGINT) AS no_death_cat,
       CAST(no_death_equine AS BIGINT) AS no_death_equine,
       CAST(no_death_buffalo AS BIGINT) AS no_death_buffalo,
       CAST(milching_jersey_cross AS INTEGER) AS milching_jersey_cross,
       CAST(milching_jersey_pure AS INTEGER) AS milching_jersey_pure,
       CAST(milching_doethra AS INTEGER) AS milching_doethra,
       CAST(dry_doethra AS INTEGER) AS dry_doethra,
       CAST(bullock_jatsha AS INTEGER) AS bullock_jatsha,
       CAST(brd_bull_jersey_cross AS INTEGER) AS brd_bull_jersey_cross,
       CAST(calf_female_jersey_cross AS INTEGER) AS calf_female_jersey_cross,
       CAST(calf_female_jersey_pure AS INTEGER) AS calf_female_jersey_pure,
       CAST(calf_male_jersey_cross AS INTEGER) AS calf_male_jersey_cross,
       CAST(male_progeny AS INTEGER) AS male_progeny,
       CAST(l_female_equine AS INTEGER) AS l_female_equine,
       CAST(l_female_poultry AS INTEGER) AS l_female_poultry,
       CAST(im_female_pig AS INTEGER) AS im_female_pig,
       CAST(im_female_sheep AS INTEGER) AS im_female_sheep,
       CAST(im_male_sheep AS INTEGER) AS im_male_sheep,
       CAST(other_livestock_cat AS INTEGER) AS other_livestock_cat,
       CAST(livestock_type_jersey_pure AS INTEGER) AS livestock_type_jersey_pure,
       CAST(livestock_type_buffalo AS INTEGER) AS livestock_type_buffalo,
       CAST(livestock_type_yanku_yankum AS INTEGER) AS livestock_type_yanku_yankum,
       CAST(livestock_type_jatsha_jatsham_1 AS INTEGER) AS livestock_type_jatsha_jatsham_1,
       CAST(livestock_type_nublang_thrabum AS INTEGER) AS livestock_type_nublang_thrabum,
       CAST(livestock_type_brown_swiss_cross AS INTEGER) AS livestock_type_brown_swiss_cross,
       CAST(livestock_type_jaba_1 AS INTEGER) AS livestock_type_jaba_1,
       CAST(fish_type_mrigal AS INTEGER) AS fish_type_mrigal,
       CAST(fish_type_cattla AS INTEGER) AS fish_type_cattla,
       CAST(fish_type_grass_carp AS INTEGER) AS fish_type_grass_carp,
       CAST(prod_type_cheese AS INTEGER) AS prod_type_cheese,
       CAST(prod_type_chugo AS INTEGER) AS prod_type_chugo,
       CAST(supervisor_note AS VARCHAR) AS supervisor_note,
       CAST(remarks AS VARCHAR) AS remarks,
       CAST(2024 AS INTEGER) AS year
FROM survey_2024
