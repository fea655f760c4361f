"""The Korean labels stored in the data that business rules depend on. They are always matched exactly."""

# Status of a store sale or of an order line.
NORMAL = "정상"
CANCELLED = "취소"
RETURNED = "반품"
LINE_STATUSES = (NORMAL, CANCELLED, RETURNED)

# Status of an order.
PAID = "결제완료"
IN_TRANSIT = "배송중"
DELIVERED = "배송완료"
PARTIALLY_CANCELLED = "부분취소"
ORDER_STATUSES = (PAID, IN_TRANSIT, DELIVERED, CANCELLED, PARTIALLY_CANCELLED)

# Status of a payment.
APPROVED = "승인"
PAYMENT_STATUSES = (APPROVED, CANCELLED, PARTIALLY_CANCELLED)

# Status of a shipment.
PREPARING = "배송준비"
SHIPMENT_STATUSES = (PREPARING, IN_TRANSIT, DELIVERED)

# Status of a return request. A clinic appointment that took place is also COMPLETED.
RECEIVED = "접수"
COMPLETED = "완료"
REJECTED = "반려"
RETURN_STATUSES = (RECEIVED, COMPLETED, REJECTED)

# Status of a cart.
OPEN = "장바구니"
ABANDONED = "이탈"
CONVERTED = "전환"
CART_STATUSES = (OPEN, ABANDONED, CONVERTED)

# Customer acquisition sources and session traffic channels.
SEARCH = "검색"
SOCIAL_ADS = "SNS광고"
REFERRAL = "추천"
ORGANIC = "오가닉"
DIRECT = "직접"
ACQUISITION_SOURCES = (SEARCH, SOCIAL_ADS, REFERRAL, ORGANIC)
TRAFFIC_CHANNELS = (*ACQUISITION_SOURCES, DIRECT)

DEVICES = ("mobile", "desktop", "tablet")
STOREFRONTS = ("app", "web")
GENDERS = ("M", "F")

# Category of a store department.
DEPARTMENT_CATEGORIES = ("LUXURY", "FASHION", "FOOD", "ELECTRONICS", "LIVING", "BEAUTY")
