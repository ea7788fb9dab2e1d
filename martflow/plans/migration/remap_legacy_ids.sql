SELECT
    CASE WHEN order_id IS NOT NULL THEN concat_ws('-', substr(md5('order:' || order_id), 1, 8), substr(md5('order:' || order_id), 9, 4), substr(md5('order:' || order_id), 13, 4), substr(md5('order:' || order_id), 17, 4), substr(md5('order:' || order_id), 21, 12)) END AS order_id_uid,
    order_number,
    CASE WHEN customer_id IS NOT NULL THEN concat_ws('-', substr(md5('customer:' || customer_id), 1, 8), substr(md5('customer:' || customer_id), 9, 4), substr(md5('customer:' || customer_id), 13, 4), substr(md5('customer:' || customer_id), 17, 4), substr(md5('customer:' || customer_id), 21, 12)) END AS customer_id_uid,
    guest_email,
    status,
    currency,
    subtotal,
    discount_amount,
    tax_amount,
    shipping_amount,
    total_amount,
    coupon_code,
    payment_method,
    channel,
    shipping_country,
    shipping_province,
    shipping_postcode,
    created_at,
    delivered_at,
    completed_at,
    cancelled_at,
    updated_at
FROM shop_orders
