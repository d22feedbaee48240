-- needs: address_versions
SELECT md5(natural_key) || if(version_no = 1, '', '-' || valid_from) AS surrogate_key,
    natural_key, version_no,
    region AS customer_region, city AS customer_city, state AS customer_state,
    valid_from, valid_to, valid_to IS NULL AS is_current
FROM address_versions
WHERE party = 'customer'
