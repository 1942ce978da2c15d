SELECT paymentid, paymenttype, paymentdescription FROM payment_methods
