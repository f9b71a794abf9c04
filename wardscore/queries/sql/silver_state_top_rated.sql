SELECT hospital_id, hospital_name, state, city, hospital_type, is_overall_rating_suppressed, overall_rating
FROM $silver_hospital
WHERE state = 'VA'
ORDER BY overall_rating DESC NULLS LAST, hospital_id
LIMIT 20
